-- uses: open_lines
SELECT plant_id, warehouse_id, material_id,
    coalesce(max(unrestricted), 0) AS stock, coalesce(sum(remaining_quantity), 0) AS demand
FROM mb52 FULL JOIN open_lines USING (plant_id, warehouse_id, material_id)
GROUP BY ALL
