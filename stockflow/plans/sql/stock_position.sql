-- uses: last_movements
SELECT plant_id || warehouse_id AS location_id, material_id,
    unrestricted, blocked, in_transfer, in_transit, mrp_priority,
    coalesce(moved_on, DATE '2018-01-01') AS last_movement
FROM mb52
LEFT JOIN zmrp USING (warehouse_id, material_id)
LEFT JOIN last_movements USING (warehouse_id, material_id)
