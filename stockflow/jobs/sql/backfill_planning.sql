SELECT *, false AS added FROM zmrp
UNION BY NAME
SELECT warehouse_id, material_id, true AS added
FROM mb52 ANTI JOIN zmrp USING (warehouse_id, material_id)
