WITH moved AS (
    SELECT plant_id, warehouse_id, material_id, strftime(entry_date, '%Y-%m') AS month_of_stock,
        sum(quantity) FILTER (quantity > 0) AS came, -sum(quantity) FILTER (quantity < 0) AS went
    FROM mb51
    WHERE warehouse_id IS NOT NULL AND quantity IS NOT NULL
        AND strftime(entry_date, '%Y-%m') IN (SELECT month_of_stock FROM mcba)
    GROUP BY ALL
), compared AS (
    SELECT plant_id, warehouse_id, material_id, month_of_stock,
        coalesce(came, 0) AS moved_in, coalesce(went, 0) AS moved_out,
        coalesce(received_quantity, 0) AS received_quantity,
        coalesce(issued_quantity, 0) AS issued_quantity,
        CASE WHEN mcba.plant_id IS NULL THEN 'no_history'
             WHEN moved.plant_id IS NULL THEN 'no_movements' ELSE 'differs' END AS status
    FROM moved FULL JOIN mcba USING (plant_id, warehouse_id, material_id, month_of_stock)
)
SELECT * FROM compared
WHERE abs(moved_in - received_quantity) > 0.001 OR abs(moved_out - issued_quantity) > 0.001
