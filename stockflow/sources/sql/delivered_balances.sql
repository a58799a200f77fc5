-- uses: kept_lines
SELECT v['plant_id'] AS plant_id, v['material_id'] AS material_id,
    v['warehouse_id'] AS warehouse_id,
    v['mrp_type'] AS mrp_type, v['month_of_stock'] AS month_of_stock,
    v['issued_quantity']::DOUBLE AS issued_quantity,
        v['received_quantity']::DOUBLE AS received_quantity,
    v['stock_quantity']::DOUBLE AS stock_quantity, v['stock_value']::DOUBLE AS stock_value,
    v['received_value']::DOUBLE AS received_value, v['issued_value']::DOUBLE AS issued_value,
    delivery_no, is_first
FROM kept_lines WHERE file_name = 'mcba.csv'
