-- The line store: every line of the latest upload of each file.
SELECT file_name, line_no, line FROM export_lines e
WHERE uploaded_at = (SELECT max(uploaded_at) FROM export_lines x WHERE x.file_name = e.file_name)
