-- uses: missing_materials, master_records, valued_movements, open_lines
WITH lacking AS (
    SELECT material_id, 'missing' AS status FROM missing_materials WHERE material_id IS NOT NULL
    UNION ALL SELECT material_id, 'placeholder' FROM master_records WHERE placeholder
)
SELECT material_id, status, count(movement_id) AS movements, max(entry_date) AS last_entry_date,
    coalesce(sum(abs(movement_value) * exchange_rate), 0) AS moved_value_euro,
    (SELECT count(*) FROM mb52 WHERE mb52.material_id = lacking.material_id AND unrestricted > 0)
        AS stocked_locations,
    (SELECT count(*) FROM open_lines AS l WHERE l.material_id = lacking.material_id) AS open_lines
FROM lacking LEFT JOIN valued_movements USING (material_id)
GROUP BY lacking.material_id, status
