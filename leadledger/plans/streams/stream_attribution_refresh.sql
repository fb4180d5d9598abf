SELECT * EXCLUDE (sessions, clicks, attribution_method) FROM {{patient_attribution}}
