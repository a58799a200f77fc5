-- uses: delivered_materials, master_records, first_categories
WITH merged AS (
    SELECT * EXCLUDE (placeholder, delivery_no, file_name, is_first),
        CASE WHEN delivery_no IS NULL THEN 'stored'
             WHEN bool_or(placeholder) OVER same_key THEN 'replaced' ELSE 'added' END AS origin
    FROM (
        SELECT * FROM master_records
        UNION ALL BY NAME SELECT * FROM delivered_materials WHERE file_name = 'ZMM001-Extra.csv'
    )
    WINDOW same_key AS (PARTITION BY material_id)
    QUALIFY row_number() OVER (same_key ORDER BY placeholder IS TRUE, delivery_no NULLS FIRST) = 1
)
SELECT merged.*, coalesce(pic_number, material_id) AS pic_number,
    coalesce(monos_category, 'NOT MONO') AS monos_category
FROM merged LEFT JOIN picps USING (material_id) LEFT JOIN first_categories USING (material_id)
