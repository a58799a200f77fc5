-- uses: calendar_balances
WITH empty AS (
    SELECT *, date_diff('month', DATE '2000-01-01', first_day)
        - row_number() OVER (PARTITION BY plant_id, warehouse_id, material_id
            ORDER BY first_day) AS spell
    FROM calendar_balances WHERE stock_quantity <= 0
), spells AS (
    SELECT plant_id, warehouse_id, material_id, spell, min(month_of_stock) AS first_month,
        max(month_of_stock) AS last_month, count(*)::INT AS month_count,
        strftime(max(first_day) + INTERVAL 1 MONTH, '%Y-%m') AS month_of_stock
    FROM empty GROUP BY plant_id, warehouse_id, material_id, spell
)
SELECT plant_id, warehouse_id, material_id, first_month, last_month, month_count,
    coalesce(stock_quantity > 0, false) AS recovered, mrp_priority
FROM spells
LEFT JOIN mcba USING (plant_id, warehouse_id, material_id, month_of_stock)
LEFT JOIN zmrp USING (warehouse_id, material_id)
