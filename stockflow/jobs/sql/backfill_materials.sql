-- uses: missing_materials
SELECT *, false AS added FROM zmm001
UNION ALL BY NAME
SELECT material_id, '0000000' AS material_group, '0000' AS material_type,
    DATE '1900-01-01' AS created_date, DATE '1900-01-01' AS last_change_date, true AS added
FROM missing_materials WHERE material_id IS NOT NULL
