-- uses: stock_and_demand
WITH balances AS (
    SELECT material_id, country_code, plant_id, warehouse_id, greatest(stock, 0) - demand AS surplus
    FROM stock_and_demand JOIN locations USING (plant_id, warehouse_id)
), spans AS (
    SELECT *, sum(abs(surplus)) OVER queue AS upto, upto - abs(surplus) AS since
    FROM balances
    WINDOW queue AS (PARTITION BY material_id, country_code, sign(surplus)
                     ORDER BY abs(surplus) DESC, plant_id, warehouse_id)
)
SELECT material_id, country_code,
    giver.plant_id AS from_plant_id, giver.warehouse_id AS from_warehouse_id,
    taker.plant_id AS to_plant_id, taker.warehouse_id AS to_warehouse_id,
    least(giver.upto, taker.upto) - greatest(giver.since, taker.since) AS quantity
FROM spans AS giver JOIN spans AS taker USING (material_id, country_code)
WHERE giver.surplus > 0 AND taker.surplus < 0 AND quantity > 0.000001
