-- uses: real_movements, valued_movements
SELECT plant_id, warehouse_id, date_trunc('week', entry_date)::DATE AS week_start,
    count(*) AS movements,
    coalesce(sum(euros) FILTER (euros > 0), 0) AS inflow_euro,
    coalesce(-sum(euros) FILTER (euros < 0), 0) AS outflow_euro,
    count(*) - count(exchange_rate) AS unrated_movements
FROM valued_movements SEMI JOIN real_movements USING (movement_id)
WHERE entry_date IS NOT NULL
GROUP BY ALL
