-- uses: delivered_movements
SELECT plant_id, warehouse_id, material_id, coalesce(max(unrestricted), 0) AS opening_stock,
    count(line_no) AS movements,
    coalesce(max(unrestricted), 0) + coalesce(sum(quantity), 0) AS current_stock
FROM mb52 FULL JOIN delivered_movements USING (plant_id, warehouse_id, material_id)
GROUP BY ALL
