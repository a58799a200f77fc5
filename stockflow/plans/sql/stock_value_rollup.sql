-- uses: valued_balances
SELECT month_of_stock, level_name,
    if(depth >= 1, continent, NULL) AS continent, if(depth >= 2, country, NULL) AS country,
    if(depth >= 3, plant_id, NULL) AS plant_id, if(depth >= 4, warehouse_id, NULL) AS warehouse_id,
    coalesce(sum(stock_value_euro), 0) AS stock_value_euro,
    coalesce(sum(issued_value_euro), 0) AS issued_value_euro,
    count(*) - count(exchange_rate) AS unrated_rows,
    count(DISTINCT material_id) FILTER (stock_quantity > 0) AS materials_in_stock
FROM (
    SELECT *, unnest(['total', 'continent', 'country', 'plant', 'warehouse']) AS level_name,
        unnest(range(5)) AS depth
    FROM valued_balances
)
GROUP BY ALL
