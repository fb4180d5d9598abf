SELECT
    intake_id, intake.tenant_id, strftime({{utc: intake_at}}, '%Y-%m') AS month,
    {{typed_key: market}} AS market, lead_id,
    CASE WHEN lead_id IS NOT NULL THEN {{group_channel: channel_group}} END AS channel,
    campaign_name, {{hours: captured_at; intake_at}} AS lag_hours, intake.click_id, intake_at
FROM patient_intakes AS intake
LEFT JOIN lead_captures AS capture ON capture.tenant_id = intake.tenant_id
    AND capture.click_id = nullif(intake.click_id, '') AND captured_at <= intake_at
QUALIFY row_number() OVER (PARTITION BY intake_id ORDER BY captured_at DESC, lead_id DESC) = 1
