-- uses: delivered_rates, rated_locations
WITH new_rates (currency, new_rate) AS (
    SELECT from_currency, exchange_rate FROM delivered_rates WHERE is_newest
    UNION ALL SELECT from_currency, exchange_rate FROM zfi
    WHERE 'zfi.csv' NOT IN (SELECT file_name FROM extract_lines)
), totals AS (
    SELECT currency, month_of_stock, coalesce(sum(stock_value), 0) AS stock_value,
        exchange_rate AS old_rate, new_rate
    FROM mcba
    LEFT JOIN rated_locations USING (plant_id, warehouse_id)
    LEFT JOIN new_rates USING (currency)
    GROUP BY ALL
)
SELECT *, stock_value * old_rate AS old_value_euro, stock_value * new_rate AS new_value_euro
FROM totals
