SELECT * FROM {{kpis_by_month: {{patient_attribution}} }}
