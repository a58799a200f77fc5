-- uses: missing_materials
SELECT material_id FROM missing_materials WHERE left(material_id, 1) IN ('F', '4', '6')
