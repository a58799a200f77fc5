-- uses: kept_lines
SELECT v['plant_id'] AS plant_id, v['warehouse_id'] AS warehouse_id,
    v['material_id'] AS material_id,
    v['unrestricted']::DOUBLE AS unrestricted, v['blocked']::DOUBLE AS blocked,
    v['in_transfer']::DOUBLE AS in_transfer, v['in_transit']::DOUBLE AS in_transit,
    delivery_no, is_newest
FROM kept_lines WHERE file_name = 'mb52.csv'
