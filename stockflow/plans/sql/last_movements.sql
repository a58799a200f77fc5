-- uses: real_movements
SELECT warehouse_id, material_id, max(entry_date) AS moved_on
FROM real_movements
GROUP BY ALL
