WITH visits AS (
    SELECT DISTINCT tenant_id, email_key, intake_at
    FROM intake_contacts JOIN patient_intakes USING (tenant_id, intake_id)
    WHERE email_key <> ''
),
sent AS (
    SELECT
        send_id, tenant_id, email_key, sent_at, {{typed_key: sequence_name}} AS name,
        opened_at >= sent_at AS opened, clicked_at >= sent_at AS clicked,
        max(intake_at) FILTER (intake_at <= sent_at) AS last_visit,
        min(intake_at) FILTER (intake_at > sent_at) AS next_visit
    FROM mail_sends LEFT JOIN visits USING (tenant_id, email_key)
    GROUP BY ALL
)
SELECT
    tenant_id, name AS sequence_name, count(*) AS mails, count(DISTINCT lapsed) AS lapsed_patients,
    count(DISTINCT lapsed) FILTER (opened) AS openers,
    count(DISTINCT lapsed) FILTER (clicked) AS clickers,
    count(DISTINCT lapsed) FILTER ({{hours: sent_at; next_visit}} <= 60 * 24) AS returned_patients
FROM (
    SELECT *, CASE WHEN {{hours: last_visit; sent_at}} >= 90 * 24 THEN email_key END AS lapsed
    FROM sent
)
GROUP BY ALL
