-- uses: delivered_balances, delivered_valuations, delivered_planning, delivered_rates
-- uses: delivered_movements
WITH moved AS (
    SELECT warehouse_id, material_id, max(entry_date) AS moved_on
    FROM delivered_movements
    WHERE is_first AND movement_type NOT IN ('561', '562', '565', '951', '952', '998', '999')
    GROUP BY ALL
)
SELECT plant_id || warehouse_id AS location_id, material_id, stock_quantity,
    stock_value * exchange_rate AS stock_value_euro, month_of_stock, mrp_priority,
    stock_quantity * (total_euro_value / nullif(quantity, 0)) AS stock_sp_value_euro,
    coalesce(moved_on, DATE '2018-01-01') AS last_movement
FROM delivered_balances AS balances
LEFT JOIN delivered_valuations USING (is_first, plant_id, material_id, month_of_stock)
LEFT JOIN delivered_planning USING (is_first, warehouse_id, material_id)
LEFT JOIN moved USING (warehouse_id, material_id)
LEFT JOIN locations USING (plant_id, warehouse_id)
LEFT JOIN delivered_rates AS rates ON rates.is_first AND from_currency = locations.currency
WHERE balances.is_first
QUALIFY month_of_stock = max(month_of_stock) OVER () AND stock_quantity > 0
