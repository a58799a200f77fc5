-- uses: extract_layouts
-- Each data line with its raw fields.
-- It is well shaped if they are all of it and as many as declared.
SELECT extract_lines.*,
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
    len(fields) = field_count AND array_to_string(fields, ',') = line_text AS well_shaped
FROM extract_lines JOIN extract_layouts USING (file_name)
WHERE field_no = 1 AND line_no <> 1
