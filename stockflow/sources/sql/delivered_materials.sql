-- uses: kept_lines
SELECT v['material_id'] AS material_id, v['material_description'] AS material_description,
    v['material_group'] AS material_group,
    v['material_group_description'] AS material_group_description, v['unit'] AS unit,
    v['material_type'] AS material_type, v['created_date']::DATE AS created_date,
    v['last_change_date']::DATE AS last_change_date, delivery_no, file_name, is_first
FROM kept_lines WHERE file_name IN ('zmm001.csv', 'ZMM001-Extra.csv')
