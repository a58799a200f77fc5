-- uses: split_lines
-- One row per field of a well-shaped line, with its value as text and its fault.
WITH cleaned AS (
    SELECT delivery_no, line_no, extract_layouts.*, fields[field_no] AS raw,
        if(prefix(raw, '"'), replace(raw[2:-2], '""', '"'), raw) AS plain,
        if(kind IN ('char', 'id', 'month'),
           translate(rtrim(plain, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
           plain) AS text
    FROM split_lines JOIN extract_layouts USING (file_name)
    WHERE well_shaped
), converted AS (
    SELECT *, CASE
        WHEN text = '' THEN fallback
        WHEN kind = 'double' THEN if(
            regexp_full_match(text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(text AS DOUBLE)), text, NULL)
        WHEN kind = 'int' THEN if(
            regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS INT)::VARCHAR, NULL)
        WHEN kind = 'flag' THEN if(text IN ('0', '1'), text, NULL)
        WHEN kind IN ('date', 'month') AND contains(text, '0000') THEN NULL
        WHEN kind = 'date' AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
            THEN try_cast(text AS DATE)::VARCHAR
        WHEN kind = 'date' AND regexp_full_match(text, '\d\d?[/.-]\d\d?[/.-]\d{4}')
            THEN try_strptime(text, ['%d/%m/%Y', '%d.%m.%Y', '%d-%m-%Y'])::DATE::VARCHAR
        WHEN kind = 'month' AND regexp_full_match(text, '\d{4}-(0[1-9]|1[0-2])') THEN text
        WHEN kind = 'month' AND regexp_full_match(text, '(0[1-9]|1[0-2])[.]\d{4}')
            THEN text[4:] || '-' || text[:2]
        WHEN kind IN ('date', 'month') OR length(text) > width THEN NULL
        WHEN kind = 'char' THEN rpad(text, width, ' ')
        ELSE text END AS value
    FROM cleaned
)
SELECT delivery_no, file_name, line_no, field_no, column_name, text = '' AS empty, value,
    CASE WHEN value IS NOT NULL THEN NULL
         WHEN text = '' THEN if(required, 'missing', NULL)
         WHEN kind IN ('char', 'id', 'text') THEN 'too_long' ELSE 'bad_value' END AS fault
FROM converted
