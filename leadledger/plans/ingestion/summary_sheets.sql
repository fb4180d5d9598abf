FROM {{parsed_sheets}}
WHERE tab = 'summary' AND list_has_all(header, [
    'year', 'month', 'market', 'new_patients_online', 'total_leads', 'paid_conversions',
    'organic_conversions'
])
