SELECT * FROM {{attributed_fact: {{costed_fact: {{weekly_fact}}; 4.33}} }}
