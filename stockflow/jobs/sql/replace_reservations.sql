-- uses: kept_lines
SELECT * FROM zmb25 WHERE 'zmb25.csv' NOT IN (SELECT file_name FROM extract_lines)
UNION ALL
SELECT v['plant_id'], v['warehouse_id'], v['reservation_id'], v['reservation_item_id']::BIGINT,
    v['material_id'], v['required_quantity']::DOUBLE, v['remaining_quantity']::DOUBLE,
    v['purchase_requisition'], v['maintenance_order'], v['destination_cost_centre'],
    v['movement_type'], v['is_deleted'] = '1', v['is_final_issue'] = '1',
    v['required_date']::DATE, v['delivery_date']::DATE, v['creation_date']::DATE
FROM kept_lines WHERE file_name = 'zmb25.csv' AND is_newest
