-- uses: stock_and_demand
WITH grouped AS (SELECT * FROM stock_and_demand JOIN picps USING (material_id))
SELECT plant_id, warehouse_id, short.material_id,
    (row_number() OVER (PARTITION BY plant_id, warehouse_id, short.material_id
                        ORDER BY spare.stock - spare.demand DESC,
                            spare.material_id))::INT AS choice,
    spare.material_id AS substitute_id,
    short.demand - short.stock AS shortage,
    spare.stock - spare.demand AS spare_quantity,
    least(shortage, spare_quantity) AS usable_quantity
FROM grouped AS short JOIN grouped AS spare USING (plant_id, warehouse_id, pic_number)
WHERE short.demand > greatest(short.stock, 0) AND spare.stock > spare.demand
QUALIFY choice <= 3
