-- uses: graded_lines
SELECT project, mrp_priority, strftime(graded_lines.delivery_date, '%Y-%m') AS due_month,
    count(*) AS open_lines,
    count(*) FILTER (grade = 'covered') AS covered_lines,
    count(*) FILTER (grade = 'similar') AS similar_lines,
    avg((grade = 'covered')::INT) AS covered_share,
    count(DISTINCT graded_lines.material_id) FILTER (grade = 'short') AS short_materials
FROM graded_lines
JOIN zmb25 USING (reservation_id, reservation_item_id)
LEFT JOIN locations USING (plant_id, warehouse_id)
GROUP BY ALL
