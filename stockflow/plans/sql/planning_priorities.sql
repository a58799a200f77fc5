SELECT coalesce(plant_id, '') || zmrp.warehouse_id AS location_id, material_id, mrp_priority
FROM zmrp
LEFT JOIN locations ON locations.warehouse_id = nullif(zmrp.warehouse_id, 'USTK')
