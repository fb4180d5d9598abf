SELECT DATE '2026-05-25' AS run_date, * FROM {{as_loaded_by: '2026-05-25'; {{snapshot_rows}} }}
UNION ALL SELECT DATE '2026-06-01', * FROM {{as_loaded_by: '2026-06-01'; {{snapshot_rows}} }}
UNION ALL SELECT DATE '2026-06-08', * FROM {{as_loaded_by: '2026-06-08'; {{snapshot_rows}} }}
