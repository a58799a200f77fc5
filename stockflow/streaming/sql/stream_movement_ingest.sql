-- uses: delivered_movements, rated_locations
SELECT delivery_no, line_no, plant_id || warehouse_id AS location_id, material_id, quantity,
    movement_type, entry_date, requisition_date,
    movement_value * exchange_rate AS movement_value_euro, reservation_id, mrp_priority
FROM delivered_movements
LEFT JOIN rated_locations USING (plant_id, warehouse_id)
LEFT JOIN zmrp USING (warehouse_id, material_id)
