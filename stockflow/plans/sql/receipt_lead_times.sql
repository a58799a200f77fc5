SELECT plant_id, material_group, count(*) AS receipts, avg(days) AS mean_days,
    quantile_cont(days, 0.5) AS median_days, quantile_cont(days, 0.9) AS p90_days,
    max(days)::INT AS max_days
FROM (SELECT *, entry_date - requisition_date AS days FROM mb51)
LEFT JOIN zmm001 USING (material_id)
WHERE movement_type = '101' AND days >= 0
GROUP BY ALL
