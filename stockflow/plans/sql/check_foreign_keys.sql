-- uses: first_categories
WITH facts AS (
    SELECT 'mb51' AS child, plant_id, warehouse_id, material_id FROM mb51
    UNION ALL SELECT 'mb52', plant_id, warehouse_id, material_id FROM mb52
    UNION ALL SELECT 'mcba', plant_id, warehouse_id, material_id FROM mcba
    UNION ALL SELECT 'zmb25', plant_id, warehouse_id, material_id FROM zmb25
), orphans (constraint_name, key_text) AS (
    SELECT 'fk_mb51_movement_types', movement_type
        FROM mb51 ANTI JOIN movement_types USING (movement_type)
    UNION ALL SELECT 'fk_' || child || '_locations', plant_id || '|' || warehouse_id
        FROM facts ANTI JOIN locations USING (plant_id, warehouse_id)
    UNION ALL SELECT 'fk_' || child || '_zmm001', material_id
        FROM facts ANTI JOIN zmm001 USING (material_id)
    UNION ALL SELECT 'fk_locations_zfi', currency
        FROM locations ANTI JOIN zfi ON currency = from_currency
    UNION ALL SELECT 'fk_zmm001_picps', material_id FROM zmm001 ANTI JOIN picps USING (material_id)
    UNION ALL SELECT 'fk_zmm001_monos_categories', material_id
        FROM zmm001 ANTI JOIN first_categories USING (material_id)
    UNION ALL SELECT 'fk_mcba_sp99', plant_id || '|' || material_id || '|' || month_of_stock
        FROM mcba ANTI JOIN sp99 USING (plant_id, material_id, month_of_stock)
    UNION ALL SELECT 'fk_mb52_zmrp', warehouse_id || '|' || material_id
        FROM mb52 ANTI JOIN zmrp USING (warehouse_id, material_id)
)
SELECT constraint_name, key_text, count(*) AS child_rows
FROM orphans WHERE key_text IS NOT NULL
GROUP BY ALL
