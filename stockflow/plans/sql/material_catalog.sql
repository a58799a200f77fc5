SELECT material_id,
    material_id || ' - ' || coalesce(material_description, '') AS material,
    material_group || ' - ' || coalesce(material_group_description, '') AS material_group,
    unit, material_type
FROM zmm001
