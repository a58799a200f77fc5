-- uses: kept_lines
SELECT v['warehouse_id'] AS warehouse_id, v['material_id'] AS material_id,
    v['mrp_priority'] AS mrp_priority, is_first, is_newest
FROM kept_lines WHERE file_name = 'zmrp.csv'
