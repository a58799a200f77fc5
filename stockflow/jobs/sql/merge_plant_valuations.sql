-- uses: delivered_valuations, plant_valuations
SELECT * EXCLUDE (placeholder, delivery_no, is_first),
    CASE WHEN delivery_no IS NULL THEN 'stored'
         WHEN bool_or(placeholder) OVER same_key THEN 'replaced' ELSE 'added' END AS origin
FROM (SELECT * FROM plant_valuations UNION ALL BY NAME SELECT * FROM delivered_valuations)
WINDOW same_key AS (PARTITION BY plant_id, material_id, month_of_stock)
QUALIFY row_number() OVER (same_key ORDER BY placeholder IS TRUE, delivery_no NULLS FIRST) = 1
