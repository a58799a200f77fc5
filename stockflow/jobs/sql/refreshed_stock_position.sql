-- uses: replace_stock_snapshot, delivered_planning, delivered_movements
WITH planning AS (
    SELECT warehouse_id, material_id, mrp_priority FROM delivered_planning WHERE is_newest
    UNION ALL SELECT warehouse_id, material_id, mrp_priority FROM zmrp
    WHERE 'zmrp.csv' NOT IN (SELECT file_name FROM extract_lines)
), moved AS (
    SELECT warehouse_id, material_id, max(entry_date) AS moved_on
    FROM (SELECT * FROM mb51 UNION ALL BY NAME SELECT * FROM delivered_movements)
    WHERE movement_type NOT IN ('561', '562', '565', '951', '952', '998', '999')
    GROUP BY ALL
)
SELECT plant_id || warehouse_id AS location_id, material_id,
    unrestricted, blocked, in_transfer, in_transit, mrp_priority,
    coalesce(moved_on, DATE '2018-01-01') AS last_movement
FROM replace_stock_snapshot
LEFT JOIN planning USING (warehouse_id, material_id)
LEFT JOIN moved USING (warehouse_id, material_id)
