-- uses: extract_layouts
WITH marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM extract_lines AS earlier
        WHERE earlier.file_name = sent.file_name AND earlier.line_text = sent.line_text
            AND earlier.delivery_no < sent.delivery_no
    ) AS resent
    FROM extract_lines AS sent
    WHERE file_name IN (SELECT file_name FROM extract_layouts)
)
SELECT delivery_no, file_name, count(*) FILTER (line_no <> 1) AS data_lines,
    count(*) FILTER (line_no <> 1 AND resent) AS resent_lines,
    lag(delivery_no) OVER copies AS previous_delivery_no,
    data_lines / nullif(lag(data_lines) OVER copies, 0) AS size_ratio
FROM marked
GROUP BY delivery_no, file_name
WINDOW copies AS (PARTITION BY file_name ORDER BY delivery_no)
