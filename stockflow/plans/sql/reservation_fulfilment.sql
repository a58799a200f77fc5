WITH reserved AS (
    SELECT reservation_id, material_id, count(*) AS line_count,
        coalesce(sum(required_quantity), 0) AS required_quantity,
        coalesce(sum(remaining_quantity), 0) AS remaining_quantity
    FROM zmb25 WHERE material_id IS NOT NULL
    GROUP BY ALL
), posted AS (
    SELECT reserved.*, count(movement_id) AS movements,
        coalesce(-sum(quantity), 0) AS issued_quantity, max(entry_date) AS last_entry_date
    FROM reserved LEFT JOIN mb51 USING (reservation_id, material_id)
    GROUP BY ALL
)
SELECT *, abs(issued_quantity - (required_quantity - remaining_quantity)) <= 0.001 AS agrees
FROM posted
