-- uses: open_lines
WITH RECURSIVE queued AS (
    SELECT reservation_id, reservation_item_id, plant_id, warehouse_id, material_id,
        remaining_quantity, greatest(unrestricted, 0) AS opening,
        dense_rank() OVER (ORDER BY plant_id, warehouse_id, material_id) AS queue,
        row_number() OVER (PARTITION BY plant_id, warehouse_id, material_id
                           ORDER BY due_date NULLS FIRST,
                               reservation_id, reservation_item_id) AS turn
    FROM open_lines LEFT JOIN mb52 USING (plant_id, warehouse_id, material_id)
), turns (queue, turn, stock) AS (
    SELECT queue, turn, opening FROM queued WHERE turn = 1
    UNION ALL
    SELECT queue, turn + 1, if(remaining_quantity <= stock, stock - remaining_quantity, stock)
    FROM turns JOIN queued USING (queue, turn)
)
SELECT queued.* EXCLUDE (opening, queue, turn), remaining_quantity <= stock AS allocated,
    if(allocated, stock - remaining_quantity, stock) AS stock_after
FROM queued JOIN turns USING (queue, turn)
