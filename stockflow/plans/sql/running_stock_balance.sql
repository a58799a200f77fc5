SELECT movement_id, plant_id, warehouse_id, material_id, entry_date, quantity,
    sum(coalesce(quantity, 0)) OVER card AS balance,
    (entry_date - lag(entry_date) OVER card)::INT AS days_since_previous
FROM mb51
WINDOW card AS (PARTITION BY plant_id, warehouse_id, material_id
                ORDER BY entry_date NULLS FIRST, movement_id)
