SELECT * EXCLUDE (load_date) FROM file_report
