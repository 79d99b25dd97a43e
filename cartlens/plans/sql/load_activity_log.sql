SELECT * FROM typed_log_lines
