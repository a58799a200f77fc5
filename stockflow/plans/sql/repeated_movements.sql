SELECT min(movement_id) AS first_movement_id, max(movement_id) AS last_movement_id,
    plant_id, warehouse_id, material_id, entry_date,
    count(*) AS copies, movement_value * (count(*) - 1) AS surplus_value
FROM mb51
GROUP BY plant_id, warehouse_id, material_id, quantity, movement_type, entry_date,
    requisition_date, movement_value, reservation_id
HAVING count(*) > 1
