-- uses: real_movements, rated_locations
WITH priced AS (
    SELECT movement_id, material_id,
        abs(movement_value * exchange_rate) / abs(quantity) AS unit_price_euro
    FROM real_movements JOIN rated_locations USING (plant_id, warehouse_id)
    WHERE quantity <> 0 AND exchange_rate IS NOT NULL
), usual AS (
    SELECT material_id, median(unit_price_euro) AS median_price_euro
    FROM priced GROUP BY material_id HAVING count(*) >= 10 AND median_price_euro > 0
)
SELECT *, if(unit_price_euro > median_price_euro, 'high', 'low') AS direction
FROM priced JOIN usual USING (material_id)
WHERE unit_price_euro NOT BETWEEN median_price_euro / 10 AND median_price_euro * 10
