-- uses: rated_locations, last_movements
-- Every monthly balance with all that the valuation reports say about it.
SELECT mcba.*, plant_id || warehouse_id AS location_id, continent, country, exchange_rate,
    mrp_priority,
    stock_value * exchange_rate AS stock_value_euro,
    issued_value * exchange_rate AS issued_value_euro,
    stock_quantity * (total_euro_value / nullif(quantity, 0)) AS stock_sp_value_euro,
    coalesce(moved_on, DATE '2018-01-01') AS last_movement
FROM mcba
LEFT JOIN rated_locations USING (plant_id, warehouse_id)
LEFT JOIN sp99 USING (plant_id, material_id, month_of_stock)
LEFT JOIN zmrp USING (warehouse_id, material_id)
LEFT JOIN last_movements USING (warehouse_id, material_id)
