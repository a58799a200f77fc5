-- uses: rated_locations
WITH loaded AS (
    SELECT plant_id, entry_date, abs(movement_value) * exchange_rate AS euros,
        max(entry_date) OVER (ORDER BY movement_id) AS load_day,
        greatest(load_day - last_day(entry_date), 0) AS overdue
    FROM mb51 LEFT JOIN rated_locations USING (plant_id, warehouse_id)
    WHERE entry_date IS NOT NULL
)
SELECT plant_id, strftime(entry_date, '%Y-%m') AS entry_month,
    count(*) AS movements,
    count(*) FILTER (load_day > entry_date) AS late_movements,
    max(load_day - entry_date)::INT AS max_delay_days,
    count(*) FILTER (overdue > 0) AS after_month_movements,
    coalesce(sum(euros) FILTER (overdue > 0), 0) AS after_month_euro,
    list(overdue ORDER BY overdue)[(99 * count(*) + 99) // 100]::INT AS days_to_close
FROM loaded GROUP BY plant_id, entry_month
