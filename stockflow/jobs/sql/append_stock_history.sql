-- uses: delivered_balances
SELECT * EXCLUDE (is_first)
FROM (SELECT * FROM mcba UNION ALL BY NAME SELECT * FROM delivered_balances)
QUALIFY row_number() OVER (PARTITION BY plant_id, material_id, warehouse_id, month_of_stock
                           ORDER BY delivery_no NULLS FIRST) = 1
