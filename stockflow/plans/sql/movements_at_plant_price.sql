SELECT movement_id, max(month_of_stock) AS price_month,
    arg_max(total_euro_value / sp99.quantity, month_of_stock) AS unit_price_euro,
    mb51.quantity * unit_price_euro AS value_euro
FROM mb51
LEFT JOIN sp99 ON sp99.plant_id = mb51.plant_id AND sp99.material_id = mb51.material_id
    AND sp99.quantity > 0 AND total_euro_value IS NOT NULL
    AND month_of_stock <= strftime(entry_date, '%Y-%m')
GROUP BY movement_id, mb51.quantity
