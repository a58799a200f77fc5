SELECT *, false AS added FROM sp99
UNION BY NAME
SELECT plant_id, material_id, month_of_stock, true AS added
FROM mcba ANTI JOIN sp99 USING (plant_id, material_id, month_of_stock)
