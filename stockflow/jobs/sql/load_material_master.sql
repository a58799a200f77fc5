-- uses: delivered_materials
SELECT * EXCLUDE (delivery_no, file_name, is_first)
FROM delivered_materials WHERE file_name = 'zmm001.csv' AND is_first
