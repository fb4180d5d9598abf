SELECT * EXCLUDE (click_id, intake_at) FROM {{matched_intakes}}
