-- uses: graded_lines
SELECT maintenance_order, count(*) AS open_lines,
    count(*) FILTER (grade = 'covered') AS covered_lines,
    count(*) FILTER (grade = 'similar') AS similar_lines,
    count(*) FILTER (grade = 'short') AS short_lines,
    count(*) FILTER (grade = 'short' AND purchase_requisition IS NULL) AS short_without_requisition,
    min(delivery_date) AS first_due_date,
    CASE WHEN short_lines > 0 THEN 'waiting'
         WHEN similar_lines > 0 THEN 'substitute' ELSE 'ready' END AS status
FROM graded_lines
WHERE maintenance_order IS NOT NULL
GROUP BY maintenance_order
