SELECT DISTINCT
    intake_id, lead_id, tenant_id, {{group_channel: channel_group}} AS channel, campaign_name,
    {{hours: captured_at; intake_at}} AS lag_hours
FROM patient_intakes JOIN lead_captures USING (tenant_id, click_id)
WHERE click_id <> '' AND {{hours: captured_at; intake_at}} BETWEEN 0 AND 2400
