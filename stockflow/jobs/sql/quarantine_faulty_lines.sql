-- uses: judged_lines
SELECT delivery_no, file_name, line_no, fault, column_name, line_text
FROM judged_lines WHERE fault IS NOT NULL
