SELECT * EXCLUDE (file_id, is_latest) FROM {{summary_sheet_lines}} WHERE is_latest
