-- uses: open_lines
WITH served AS (
    SELECT open_lines.*, coalesce(unrestricted, 0) AS total_stock,
        row_number() OVER queue AS turn,
        sum(remaining_quantity) OVER queue > coalesce(unrestricted, 0) AS short
    FROM open_lines LEFT JOIN mb52 USING (plant_id, warehouse_id, material_id)
    WHERE warehouse_id IS NOT NULL AND material_id IS NOT NULL
    WINDOW queue AS (PARTITION BY plant_id, warehouse_id, material_id
                     ORDER BY due_date NULLS FIRST, reservation_id, reservation_item_id)
)
SELECT plant_id, warehouse_id, material_id, sum(remaining_quantity) AS open_quantity, total_stock,
    sum(remaining_quantity) - total_stock AS shortage,
    count(*) FILTER (short) AS short_lines,
    first(reservation_id ORDER BY turn) FILTER (short) AS first_short_reservation_id,
    first(due_date ORDER BY turn) FILTER (short) AS first_short_date
FROM served
GROUP BY plant_id, warehouse_id, material_id, total_stock
HAVING sum(remaining_quantity) > total_stock
