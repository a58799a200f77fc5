-- uses: current_stock_valuation
SELECT location_id,
    CASE WHEN age > 365 THEN '366+' WHEN age > 180 THEN '181-365'
         WHEN age > 90 THEN '91-180' ELSE '0-90' END AS age_band,
    count(*) AS materials, count(*) - count(stock_value_euro) AS unrated_materials,
    sum(stock_value_euro) AS stock_value_euro, sum(stock_sp_value_euro) AS stock_sp_value_euro
FROM (SELECT *, DATE '2020-12-31' - last_movement AS age FROM current_stock_valuation)
GROUP BY ALL
