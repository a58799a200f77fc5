SELECT material_id FROM mb51 WHERE left(material_id, 1) IN ('F', '4', '6')
EXCEPT SELECT material_id FROM zmm001
