-- uses: judged_lines, master_records, plant_valuations
WITH sound AS (
    SELECT * FROM judged_lines WHERE fault IS NULL
), earlier AS (
    SELECT file_name, key, delivery_no FROM sound
    WHERE file_name IN ('mcba.csv', 'sp99.csv', 'ZMM001-Extra.csv')
    UNION ALL SELECT 'mcba.csv', [plant_id, material_id, warehouse_id, month_of_stock], NULL
        FROM mcba
    UNION ALL SELECT 'sp99.csv', [plant_id, material_id, month_of_stock], NULL
        FROM plant_valuations WHERE NOT placeholder
    UNION ALL SELECT 'ZMM001-Extra.csv', [material_id], NULL
        FROM master_records WHERE NOT placeholder
), keys AS (
    SELECT delivery_no, file_name, key, min(line_no) AS first_line_no, count(*) AS line_count
    FROM sound GROUP BY ALL
)
SELECT k.delivery_no, k.file_name, first_line_no, array_to_string(k.key, '|') AS key_text,
    line_count, count(e.key) AS earlier_rows
FROM keys AS k
LEFT JOIN earlier AS e ON e.file_name = k.file_name AND e.key = k.key
    AND coalesce(e.delivery_no < k.delivery_no, true)
GROUP BY k.delivery_no, k.file_name, first_line_no, k.key, line_count
HAVING line_count + earlier_rows > 1
