SELECT plant_id, warehouse_id, coalesce(pic_number, material_id) AS material_category,
    sum(unrestricted) AS total_similar_stock,
    count(*) AS materials,
    first(material_id ORDER BY unrestricted DESC, material_id)
        FILTER (unrestricted IS NOT NULL) AS largest_material_id
FROM mb52 LEFT JOIN picps USING (material_id)
GROUP BY ALL
