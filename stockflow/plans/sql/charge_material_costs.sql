-- uses: open_lines, rated_locations
WITH first_lines AS (
    SELECT reservation_id, material_id, maintenance_order, destination_cost_centre FROM zmb25
    QUALIFY row_number() OVER (
        PARTITION BY reservation_id, material_id ORDER BY reservation_item_id) = 1
), items AS (
    SELECT plant_id, maintenance_order, destination_cost_centre, true AS moved,
        -movement_value * exchange_rate AS euros
    FROM mb51 JOIN movement_types USING (movement_type)
    LEFT JOIN rated_locations USING (plant_id, warehouse_id)
    LEFT JOIN first_lines USING (reservation_id, material_id)
    WHERE is_used_in_reservations
    UNION ALL
    SELECT plant_id, maintenance_order, destination_cost_centre, false, remaining_quantity * (
        SELECT arg_max(total_euro_value / quantity, month_of_stock) FROM sp99
        WHERE sp99.plant_id = l.plant_id AND sp99.material_id = l.material_id
            AND quantity > 0 AND total_euro_value IS NOT NULL)
    FROM open_lines AS l
)
SELECT plant_id,
    CASE WHEN maintenance_order IS NOT NULL THEN 'order'
        WHEN destination_cost_centre IS NOT NULL THEN 'cost_centre'
        ELSE 'unassigned' END AS receiver_kind,
    coalesce(maintenance_order, destination_cost_centre) AS receiver_id,
    count(*) FILTER (moved) AS movements,
    count(*) FILTER (NOT moved) AS open_lines,
    coalesce(sum(euros) FILTER (moved), 0) AS actual_euro,
    coalesce(sum(euros) FILTER (NOT moved), 0) AS committed_euro,
    count(*) - count(euros) AS unvalued_items
FROM items GROUP BY ALL
