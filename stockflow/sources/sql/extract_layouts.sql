-- The fields of each extract as name:type:width, where ! marks a required field and ? one that
-- defaults to the default warehouse.
WITH files (file_name, layout) AS (VALUES
    ('zfi.csv', 'from_currency:char:3:! to_currency:char:3 valid_date:date exchange_rate:double'),
    ('picps.csv', 'pic_number:id:40:! material_id:id:20:!'),
    ('monos_categories.csv', 'material_id:id:20:! monos_category:text:100:!'),
    ('zmm001.csv', 'material_id:id:20:! material_description:text material_group:text:15:!
        material_group_description:text unit:text:10 material_type:char:4:!
        created_date:date:! last_change_date:date:!'),
    ('sp99.csv', 'material_id:id:20:! quantity:double unit:text:20 total_euro_value:double
        currency:char:3 plant_id:char:4:! month_of_stock:month:!'),
    ('mb52.csv', 'plant_id:char:4:! warehouse_id:char:4:? material_id:id:20:!
        unrestricted:double blocked:double in_transfer:double in_transit:double'),
    ('mb51.csv', 'movement_id:text plant_id:char:4:! warehouse_id:char:4:? material_id:id:20:!
        quantity:double movement_type:char:3 entry_date:date requisition_date:date
        movement_value:double:! reservation_id:id:15'),
    ('mcba.csv', 'plant_id:char:4:! material_id:id:20:! warehouse_id:char:4:? mrp_type:char:2
        month_of_stock:month:! issued_quantity:double received_quantity:double
        stock_quantity:double stock_value:double received_value:double issued_value:double'),
    ('zmrp.csv', 'warehouse_id:char:4:! mrp_priority:text:6 proposed_quantity:double
        average_price:double material_id:id:20:! mrp_type:char:2'),
    ('zmb25.csv', 'plant_id:char:4:! warehouse_id:char:4:? reservation_id:id:10:!
        reservation_item_id:int:! material_id:id:20 required_quantity:double
        remaining_quantity:double purchase_requisition:text:15 maintenance_order:text:15
        destination_cost_centre:text:10 movement_type:char:3 is_deleted:flag is_final_issue:flag
        required_date:date delivery_date:date creation_date:date')
), fields AS (
    SELECT file_name, unnest(items) AS item, generate_subscripts(items, 1) AS field_no,
        len(items) AS field_count
    FROM (
        SELECT unnest(if(file_name = 'zmm001.csv', [file_name, 'ZMM001-Extra.csv'], [file_name]))
            AS file_name,
            regexp_extract_all(layout, '\S+') AS items
        FROM files
    )
)
SELECT file_name, field_no, field_count, split_part(item, ':', 1) AS column_name,
    split_part(item, ':', 2) AS kind, try_cast(split_part(item, ':', 3) AS INT) AS width,
    suffix(item, '!') AS required, if(suffix(item, '?'), 'USTK', NULL) AS fallback
FROM fields
