FROM {{weekly_fact}}
