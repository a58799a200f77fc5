SELECT plant_id || warehouse_id AS location_id,
    plant_id || ' - ' || coalesce(plant_name, '') AS plant,
    warehouse_id || ' - ' || coalesce(warehouse_name, '') AS warehouse,
    country, project
FROM locations
