-- uses: rated_locations
WITH purchases AS (
    SELECT *, strftime(requisition_date - INTERVAL 1 MONTH, '%Y-%m') AS stock_month
    FROM mb51 JOIN rated_locations USING (plant_id, warehouse_id) LEFT JOIN picps USING (material_id)
    WHERE movement_type = '101' AND quantity > 0
), idle AS (
    SELECT * FROM mcba JOIN locations USING (plant_id, warehouse_id)
    LEFT JOIN picps USING (material_id)
    WHERE stock_quantity > 0 AND issued_quantity = 0 AND received_quantity = 0
)
SELECT movement_id, stock_month,
    sum(stock_quantity) OVER (PARTITION BY movement_id) AS idle_quantity,
    i.plant_id AS source_plant_id, i.warehouse_id AS source_warehouse_id,
    i.material_id AS source_material_id,
    least(quantity, idle_quantity) AS avoidable_quantity,
    avoidable_quantity / quantity * movement_value * exchange_rate AS avoidable_euro
FROM purchases AS p JOIN idle AS i
    ON month_of_stock = stock_month AND i.country_code = p.country_code
    AND (i.material_id = p.material_id OR i.pic_number = p.pic_number)
    AND (i.plant_id <> p.plant_id OR i.warehouse_id <> p.warehouse_id)
QUALIFY row_number() OVER (
    PARTITION BY movement_id
    ORDER BY stock_quantity DESC, i.plant_id, i.warehouse_id, i.material_id) = 1
