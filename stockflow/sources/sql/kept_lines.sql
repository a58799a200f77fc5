-- uses: judged_lines
-- The first sound line of each key in each file, and whether that file is the first or newest one.
SELECT delivery_no, file_name, line_no, v, key,
    delivery_no = (SELECT min(delivery_no) FROM extract_lines) AS is_first,
    delivery_no = (SELECT max(delivery_no) FROM extract_lines AS e WHERE e.file_name = j.file_name)
        AS is_newest
FROM judged_lines AS j
WHERE fault IS NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY delivery_no, file_name, key)
