-- uses: valued_balances, plant_valuations
WITH history AS (
    SELECT plant_id, material_id, month_of_stock, coalesce(sum(stock_quantity), 0) AS held,
        sum(stock_value_euro) FILTER (stock_sp_value_euro IS NOT NULL) AS by_rate,
        sum(stock_sp_value_euro) FILTER (stock_value_euro IS NOT NULL) AS by_price
    FROM valued_balances
    GROUP BY ALL
), valuation AS (
    SELECT plant_id, material_id, month_of_stock, coalesce(quantity, 0) AS valued
    FROM plant_valuations WHERE NOT placeholder
)
SELECT plant_id, month_of_stock,
    count(held + valued) AS materials_compared,
    count(*) FILTER (abs(held - valued) > 0.001) AS quantity_mismatches,
    count(*) FILTER (valued IS NULL) AS only_in_history,
    count(*) FILTER (held IS NULL) AS only_in_valuation,
    coalesce(sum(by_rate), 0) AS value_by_rate_euro,
    coalesce(sum(by_price), 0) AS value_by_plant_price_euro
FROM history FULL JOIN valuation USING (plant_id, material_id, month_of_stock)
GROUP BY ALL
