-- uses: judged_fields
-- Each data line with its leftmost fault, its values by column name and, if sound, its key.
WITH verdicts AS (
    SELECT delivery_no, file_name, line_no,
        arg_min(fault, field_no) FILTER (fault IS NOT NULL) AS field_fault,
        arg_min(column_name, field_no) FILTER (fault IS NOT NULL) AS column_name,
        map_from_entries(list((column_name, value))) AS v
    FROM judged_fields GROUP BY delivery_no, file_name, line_no
)
SELECT delivery_no, file_name, line_no, if(well_shaped, field_fault, 'shape') AS fault,
    column_name, line_text, v,
    CASE file_name
        WHEN 'mb51.csv' THEN [delivery_no::VARCHAR, line_no::VARCHAR]
        WHEN 'zfi.csv' THEN [v['from_currency']]
        WHEN 'mb52.csv' THEN [v['plant_id'], v['warehouse_id'], v['material_id']]
        WHEN 'mcba.csv'
            THEN [v['plant_id'], v['material_id'], v['warehouse_id'], v['month_of_stock']]
        WHEN 'sp99.csv' THEN [v['plant_id'], v['material_id'], v['month_of_stock']]
        WHEN 'zmrp.csv' THEN [v['warehouse_id'], v['material_id']]
        WHEN 'zmb25.csv' THEN [v['reservation_id'], v['reservation_item_id']]
        ELSE [v['material_id']] END AS key
FROM split_lines LEFT JOIN verdicts USING (delivery_no, file_name, line_no)
