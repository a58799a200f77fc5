-- uses: kept_lines
SELECT v['material_id'] AS material_id, v['quantity']::DOUBLE AS quantity, v['unit'] AS unit,
    v['total_euro_value']::DOUBLE AS total_euro_value, v['currency'] AS currency,
    v['plant_id'] AS plant_id, v['month_of_stock'] AS month_of_stock, delivery_no, is_first
FROM kept_lines WHERE file_name = 'sp99.csv'
