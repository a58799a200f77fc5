WITH inflows AS (
    SELECT * FROM mb51 WHERE quantity > 0 AND entry_date IS NOT NULL
), layers AS (
    SELECT plant_id, warehouse_id, material_id, movement_id, entry_date,
        least(quantity, unrestricted - (sum(quantity) OVER newest_first - quantity))
            AS layer_quantity,
        movement_value * layer_quantity / quantity AS layer_value
    FROM mb52 JOIN inflows USING (plant_id, warehouse_id, material_id)
    WHERE unrestricted > 0
    WINDOW newest_first AS (PARTITION BY plant_id, warehouse_id, material_id
                            ORDER BY entry_date DESC, movement_id DESC)
    UNION ALL BY NAME
    SELECT plant_id, warehouse_id, material_id,
        max(unrestricted) - coalesce(sum(quantity), 0) AS layer_quantity
    FROM mb52 LEFT JOIN inflows USING (plant_id, warehouse_id, material_id)
    GROUP BY ALL
)
SELECT * FROM layers WHERE layer_quantity > 0.000001
