-- uses: last_movements, open_lines
SELECT plant_id, warehouse_id, material_id, unrestricted,
    coalesce(moved_on, DATE '2018-01-01') AS last_movement,
    (DATE '2020-12-31' - last_movement)::INT AS idle_days,
    unrestricted * (
        SELECT arg_max(total_euro_value / quantity, month_of_stock) FROM sp99
        WHERE sp99.plant_id = mb52.plant_id AND sp99.material_id = mb52.material_id
            AND quantity > 0 AND total_euro_value IS NOT NULL
    ) AS value_euro,
    (SELECT coalesce(sum(remaining_quantity), 0) FROM open_lines AS l
     WHERE l.material_id = mb52.material_id) AS demand_elsewhere
FROM mb52
LEFT JOIN last_movements USING (warehouse_id, material_id)
ANTI JOIN open_lines USING (plant_id, warehouse_id, material_id)
WHERE unrestricted > 0 AND idle_days > 365
