-- uses: valued_movements
SELECT plant_id, strftime(entry_date, '%Y-%m') AS entry_month, movement_type_group,
    count(*) AS movements, count(DISTINCT material_id) AS materials,
    coalesce(sum(euros) FILTER (euros > 0), 0) AS inflow_euro,
    coalesce(-sum(euros) FILTER (euros < 0), 0) AS outflow_euro,
    count(*) - count(exchange_rate) AS unrated_movements
FROM valued_movements LEFT JOIN movement_types USING (movement_type)
GROUP BY ALL
