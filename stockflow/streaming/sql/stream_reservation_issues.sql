SELECT line.reservation_id, reservation_item_id, movement_id, line.material_id,
    -quantity AS issued_quantity, (entry_date - creation_date)::INT AS days_to_issue
FROM zmb25 AS line
LEFT JOIN mb51 ON mb51.reservation_id = line.reservation_id AND mb51.material_id = line.material_id
    AND quantity < 0 AND entry_date BETWEEN creation_date AND creation_date + 90
WHERE line.material_id IS NOT NULL AND creation_date IS NOT NULL
