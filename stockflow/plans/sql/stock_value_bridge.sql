-- uses: calendar_balances, rated_locations
WITH valued AS (
    SELECT plant_id, warehouse_id, material_id, first_day, stock_quantity AS quantity,
        stock_value * exchange_rate AS euros
    FROM calendar_balances JOIN rated_locations USING (plant_id, warehouse_id)
    WHERE euros IS NOT NULL AND quantity IS NOT NULL
), opening AS (
    SELECT plant_id, warehouse_id, material_id, (first_day + INTERVAL 1 MONTH)::DATE AS first_day,
        euros AS old_euros, euros / nullif(quantity, 0) AS old_price
    FROM valued
)
SELECT plant_id, strftime(first_day, '%Y-%m') AS month_of_stock,
    coalesce(sum(old_euros), 0) AS opening_euro,
    coalesce(sum(euros) FILTER (old_euros IS NULL), 0) AS started_euro,
    coalesce(sum(-old_euros) FILTER (euros IS NULL), 0) AS ended_euro,
    coalesce(sum(coalesce(quantity * old_price, euros) - old_euros), 0) AS volume_euro,
    coalesce(sum(euros - quantity * old_price), 0) AS price_euro,
    coalesce(sum(euros), 0) AS closing_euro
FROM valued FULL JOIN opening USING (plant_id, warehouse_id, material_id, first_day)
WHERE first_day <= (SELECT max(first_day) FROM calendar_balances)
GROUP BY ALL
