-- uses: calendar_balances
WITH counted AS (
    SELECT *, 1 + date_diff('month',
        min(first_day) OVER (PARTITION BY plant_id, warehouse_id, material_id),
            first_day) AS month_no
    FROM calendar_balances
), demands AS (
    SELECT *, month_no - lag(month_no, 1, 0)
        OVER (PARTITION BY plant_id, warehouse_id, material_id ORDER BY month_no) AS gap
    FROM counted WHERE issued_quantity > 0
)
SELECT plant_id, warehouse_id, material_id, count(*) AS demand_months,
    list_reduce(list(issued_quantity ORDER BY month_no), lambda level, x: 0.9 * level + 0.1 * x)
        AS smoothed_size,
    list_reduce(list(gap::DOUBLE ORDER BY month_no), lambda level, x: 0.9 * level + 0.1 * x)
        AS smoothed_interval,
    smoothed_size / smoothed_interval AS monthly_rate
FROM demands
GROUP BY plant_id, warehouse_id, material_id
