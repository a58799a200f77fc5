WITH latest AS (
    SELECT * FROM mcba WHERE month_of_stock = (SELECT max(month_of_stock) FROM mcba)
)
SELECT plant_id, warehouse_id, material_id,
    coalesce(unrestricted, 0) + coalesce(blocked, 0) AS snapshot_quantity,
    coalesce(stock_quantity, 0) AS history_quantity,
    CASE WHEN latest.material_id IS NULL THEN 'no_history'
         WHEN mb52.material_id IS NULL THEN 'no_snapshot' ELSE 'differs' END AS status
FROM mb52 FULL JOIN latest USING (plant_id, warehouse_id, material_id)
WHERE abs(snapshot_quantity - history_quantity) > 0.001
