SELECT * FROM typed_profile_lines
