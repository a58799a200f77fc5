-- uses: kept_lines
SELECT delivery_no, line_no, is_first, v['plant_id'] AS plant_id, v['warehouse_id'] AS warehouse_id,
    v['material_id'] AS material_id, v['quantity']::DOUBLE AS quantity,
    v['movement_type'] AS movement_type, v['entry_date']::DATE AS entry_date,
    v['requisition_date']::DATE AS requisition_date, v['movement_value']::DOUBLE AS movement_value,
    v['reservation_id'] AS reservation_id
FROM kept_lines WHERE file_name = 'mb51.csv'
