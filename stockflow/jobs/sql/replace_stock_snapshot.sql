-- uses: delivered_stock
SELECT * EXCLUDE (delivery_no, is_newest) FROM delivered_stock WHERE is_newest
UNION ALL SELECT * FROM mb52 WHERE 'mb52.csv' NOT IN (SELECT file_name FROM extract_lines)
