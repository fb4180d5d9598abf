SELECT
    file_id, is_latest, tenant_id, line_no::INTEGER AS line_no,
    {{cell_whole: cells[list_position(header, 'year')]; 0; 9999}} AS year,
    {{cell_whole: cells[list_position(header, 'month')]; 0; 9999}} AS month,
    {{typed_key: cells[list_position(header, 'market')]}} AS market,
    {{cell_number: cells[list_position(header, 'new_patients_online')]}} AS new_patients_online,
    {{cell_number: cells[list_position(header, 'total_leads')]}} AS total_leads,
    {{cell_number: cells[list_position(header, 'paid_conversions')]}} AS paid_conversions,
    {{cell_number: cells[list_position(header, 'organic_conversions')]}} AS organic_conversions
FROM (
    SELECT *, unnest(lines) AS cells, generate_subscripts(lines, 1) AS line_no
    FROM {{summary_sheets}}
)
