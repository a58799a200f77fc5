-- uses: kept_lines
WITH first_files AS (
    SELECT DISTINCT delivery_no, file_name FROM extract_lines
    WHERE delivery_no = (SELECT min(delivery_no) FROM extract_lines)
), surviving AS (
    SELECT material_id FROM mb51
    UNION SELECT material_id FROM mcba
    UNION SELECT material_id FROM mb52 WHERE 'mb52.csv' NOT IN (SELECT file_name FROM first_files)
    UNION SELECT material_id FROM zmrp WHERE 'zmrp.csv' NOT IN (SELECT file_name FROM first_files)
    UNION SELECT material_id FROM zmb25 WHERE 'zmb25.csv' NOT IN (SELECT file_name FROM first_files)
), used AS (
    SELECT v['material_id'] AS material_id, delivery_no FROM kept_lines
    WHERE file_name IN ('mb51.csv', 'mcba.csv', 'mb52.csv', 'zmrp.csv', 'zmb25.csv')
    UNION ALL SELECT material_id, (SELECT min(delivery_no) FROM first_files) FROM surviving
)
SELECT material_id, min(delivery_no) AS delivery_no
FROM used ANTI JOIN zmm001 USING (material_id)
WHERE left(material_id, 1) IN ('F', '4', '6') AND delivery_no IS NOT NULL
GROUP BY material_id
