-- uses: latest_year, open_lines
WITH demand AS (
    SELECT plant_id, warehouse_id, material_id,
        sum(issued_quantity) / (SELECT count(*) FROM latest_year) AS monthly_demand,
        sum(issued_quantity ** 2) / (SELECT count(*) FROM latest_year) AS mean_square
    FROM mcba JOIN latest_year USING (month_of_stock)
    WHERE issued_quantity > 0
    GROUP BY plant_id, warehouse_id, material_id
), receipts AS (
    SELECT plant_id, material_id, entry_date - requisition_date AS days
    FROM mb51 WHERE movement_type = '101' AND days >= 0
), own AS (
    SELECT plant_id, material_id, avg(days) AS mean, var_pop(days) AS variance
    FROM receipts GROUP BY ALL
), usual AS (
    SELECT plant_id, avg(days) AS mean, var_pop(days) AS variance FROM receipts GROUP BY ALL
), reservations AS (
    SELECT plant_id, warehouse_id, material_id, sum(remaining_quantity) AS reserved
    FROM open_lines GROUP BY ALL
)
SELECT plant_id, warehouse_id, material_id, monthly_demand,
    coalesce(own.mean, usual.mean) AS lead_days,
    -- The factor is the 95% quantile of the standard normal distribution.
    1.6448536269514722 * sqrt(
        lead_days / 30 * greatest(mean_square - monthly_demand ** 2, 0)
        + (monthly_demand / 30) ** 2 * coalesce(own.variance, usual.variance)) AS safety_stock,
    monthly_demand * lead_days / 30 + safety_stock AS reorder_point,
    coalesce(unrestricted, 0) + coalesce(in_transfer, 0) + coalesce(in_transit, 0)
        - coalesce(reserved, 0) AS available,
    if(reorder_point < available, 0, reorder_point - available) AS shortfall
FROM demand
LEFT JOIN own USING (plant_id, material_id)
LEFT JOIN usual USING (plant_id)
LEFT JOIN mb52 USING (plant_id, warehouse_id, material_id)
LEFT JOIN reservations USING (plant_id, warehouse_id, material_id)
