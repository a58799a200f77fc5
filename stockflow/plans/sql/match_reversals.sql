SELECT r.movement_id AS reversal_id, o.movement_id AS original_id,
    (r.entry_date - o.entry_date)::INT AS days_between
FROM mb51 AS r
LEFT JOIN mb51 AS o ON o.movement_type = left(r.movement_type, 2) || '1'
    AND o.plant_id = r.plant_id AND o.material_id = r.material_id
    AND o.warehouse_id IS NOT DISTINCT FROM r.warehouse_id
    AND o.reservation_id IS NOT DISTINCT FROM r.reservation_id
    AND o.quantity = -r.quantity AND o.movement_value = -r.movement_value
    AND (o.entry_date < r.entry_date
        OR o.entry_date = r.entry_date AND o.movement_id < r.movement_id)
WHERE r.movement_type IN ('102', '202', '222', '262')
QUALIFY row_number() OVER (PARTITION BY r.movement_id
    ORDER BY o.entry_date DESC, o.movement_id DESC) = 1
