SELECT material_id FROM mb51
UNION SELECT material_id FROM mb52
UNION SELECT material_id FROM mcba
UNION SELECT material_id FROM zmb25
UNION SELECT material_id FROM zmrp
EXCEPT SELECT material_id FROM zmm001
