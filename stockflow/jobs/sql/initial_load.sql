-- uses: kept_lines
WITH loaded AS (
    SELECT replace(file_name, '.csv', '') AS table_name, key, v FROM kept_lines WHERE is_first
    UNION ALL SELECT 'locations', [plant_id, warehouse_id], NULL FROM locations
    UNION ALL SELECT 'movement_types', [movement_type], NULL FROM movement_types
), repaired AS (
    SELECT table_name, key FROM loaded
    UNION SELECT unnest(['zmm001', 'picps', 'monos_categories']), [v['material_id']] FROM loaded
        WHERE table_name IN ('zmm001', 'mb51', 'mb52', 'mcba', 'zmb25', 'zmrp')
            AND v['material_id'] IS NOT NULL
    UNION SELECT 'sp99', [v['plant_id'], v['material_id'], v['month_of_stock']] FROM loaded
        WHERE table_name = 'mcba'
    UNION SELECT 'zmrp', [v['warehouse_id'], v['material_id']] FROM loaded WHERE table_name = 'mb52'
), counted AS (
    SELECT name,
        (SELECT count(*) FROM loaded WHERE table_name = name) AS rows_loaded,
        (SELECT count(*) FROM repaired WHERE table_name = name) AS rows_final,
        (SELECT count(*) FROM judged_lines ANTI JOIN kept_lines
            USING (delivery_no, file_name, line_no)
         WHERE file_name = name || '.csv'
            AND delivery_no = (SELECT min(delivery_no) FROM extract_lines)) AS lines_rejected
    FROM unnest(['zfi', 'locations', 'movement_types', 'picps', 'monos_categories', 'zmm001',
                 'sp99', 'mb52', 'mb51', 'mcba', 'zmrp', 'zmb25']) AS names (name)
)
SELECT name AS table_name, rows_loaded, lines_rejected,
    rows_final - rows_loaded AS rows_backfilled, rows_final
FROM counted
