-- uses: calendar_balances
SELECT plant_id, warehouse_id, material_id, month_of_stock,
    lag(month_of_stock) OVER series AS previous_month,
    (date_diff('month', lag(first_day) OVER series, first_day) - 1)::INT AS months_skipped,
    stock_quantity,
    lag(stock_quantity) OVER series + coalesce(received_quantity, 0) - coalesce(issued_quantity, 0)
        AS expected_quantity
FROM calendar_balances
WHERE stock_quantity IS NOT NULL
WINDOW series AS (PARTITION BY plant_id, warehouse_id, material_id ORDER BY first_day)
QUALIFY abs(stock_quantity - expected_quantity) > 0.001
