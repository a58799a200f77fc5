-- uses: valued_movements
SELECT concat(plant_id, warehouse_id) AS location_id, material_id, quantity, movement_type,
    entry_date, requisition_date, euros AS movement_value_euro, reservation_id, mrp_priority
FROM valued_movements LEFT JOIN zmrp USING (warehouse_id, material_id)
