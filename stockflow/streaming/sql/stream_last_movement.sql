-- uses: real_movements
SELECT warehouse_id, material_id, entry_date AS last_movement, movement_id AS last_movement_id,
    plant_id AS last_plant_id, count(*) OVER same_key AS real_movements
FROM real_movements
WHERE warehouse_id IS NOT NULL AND entry_date IS NOT NULL
WINDOW same_key AS (PARTITION BY warehouse_id, material_id)
QUALIFY row_number() OVER (same_key ORDER BY entry_date DESC, movement_id DESC) = 1
