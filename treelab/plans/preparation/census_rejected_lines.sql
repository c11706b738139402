-- uses: parsed_lines
SELECT line_id, file_name, line_no, n_values, reason, field_name FROM parsed_lines WHERE reason IS NOT NULL
