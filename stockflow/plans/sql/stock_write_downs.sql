-- uses: fifo_stock_layers, rated_locations
WITH aged AS (
    SELECT *, DATE '2020-12-31' - entry_date AS age,
        CASE WHEN age > 730 THEN 1 WHEN age > 365 THEN 0.5
            WHEN age > 180 THEN 0.25 ELSE 0 END AS lost
    FROM fifo_stock_layers
)
SELECT plant_id, warehouse_id, material_id, min(entry_date) AS oldest_inflow,
    sum(layer_quantity) FILTER (age > 180) AS aged_quantity,
    sum(layer_value * exchange_rate) AS cost_euro,
    sum(layer_value * lost * exchange_rate) AS write_down_euro
FROM aged LEFT JOIN rated_locations USING (plant_id, warehouse_id)
GROUP BY ALL HAVING max(age) > 180
