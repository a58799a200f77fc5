-- uses: delivered_movements
SELECT delivery_no, line_no,
    (SELECT coalesce(max(movement_id), 0) FROM mb51)
        + row_number() OVER (ORDER BY delivery_no, line_no) AS movement_id,
    * EXCLUDE (delivery_no, line_no, is_first)
FROM delivered_movements
