-- uses: valued_movements
WITH bought AS (
    SELECT material_id, year(entry_date)::INT AS entry_year, plant_id, sum(quantity) AS quantity,
        sum(euros) / sum(quantity) AS unit_price_euro
    FROM valued_movements
    WHERE movement_type = '101' AND entry_date IS NOT NULL AND quantity > 0 AND euros > 0
    GROUP BY ALL
)
SELECT *, first_value(plant_id) OVER cheapest AS best_plant_id,
    first_value(unit_price_euro) OVER cheapest AS best_price_euro,
    (unit_price_euro - best_price_euro) * quantity AS excess_euro
FROM bought
WINDOW cheapest AS (PARTITION BY material_id, entry_year ORDER BY unit_price_euro, plant_id)
QUALIFY unit_price_euro > best_price_euro * 1.05
