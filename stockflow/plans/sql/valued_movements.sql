-- uses: rated_locations
SELECT mb51.*, project, exchange_rate, movement_value * exchange_rate AS euros
FROM mb51 LEFT JOIN rated_locations USING (plant_id, warehouse_id)
