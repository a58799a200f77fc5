-- uses: similar_stock_pools
WITH lines AS (
    SELECT zmb25.* REPLACE (coalesce(delivery_date, required_date) AS delivery_date),
        coalesce(pic_number, material_id) AS material_category,
        if(is_deleted OR is_final_issue OR remaining_quantity <= 0, 0, remaining_quantity) AS wanted
    FROM zmb25 LEFT JOIN picps USING (material_id)
)
SELECT concat(plant_id, warehouse_id) AS location_id, reservation_id, reservation_item_id,
    material_id, material_category, required_quantity, remaining_quantity,
    wanted AS corrected_remaining_quantity, purchase_requisition, maintenance_order,
    is_deleted, is_final_issue, creation_date, delivery_date, mrp_priority,
    coalesce(unrestricted, 0) - sum(wanted) OVER own AS leftover_stock,
    coalesce(unrestricted, 0) AS total_stock,
    coalesce(pools.total_similar_stock, 0) AS total_similar_stock,
    coalesce(pools.total_similar_stock, 0) - sum(wanted) OVER pooled AS leftover_similar_stock
FROM lines
LEFT JOIN zmrp USING (warehouse_id, material_id)
LEFT JOIN mb52 USING (plant_id, warehouse_id, material_id)
LEFT JOIN similar_stock_pools AS pools USING (plant_id, warehouse_id, material_category)
WINDOW
    own AS (PARTITION BY plant_id, warehouse_id, material_id
            ORDER BY delivery_date NULLS FIRST, reservation_id, reservation_item_id),
    pooled AS (PARTITION BY plant_id, warehouse_id, material_category
               ORDER BY delivery_date NULLS FIRST, reservation_id, reservation_item_id)
