-- uses: kept_lines
SELECT v['material_id'] AS material_id, v['monos_category'] AS monos_category
FROM kept_lines WHERE file_name = 'monos_categories.csv' AND is_first
