SELECT plant_id, warehouse_id, material_id,
    coalesce(max(unrestricted), 0) + coalesce(max(blocked), 0) AS stock_now,
    coalesce(sum(quantity) FILTER (quantity > 0), 0) AS received_since,
    coalesce(sum(-quantity) FILTER (quantity < 0), 0) AS issued_since,
    stock_now - received_since + issued_since AS stock_then
FROM mb52
FULL JOIN (SELECT * FROM mb51 WHERE entry_date > DATE '2020-06-30')
    USING (plant_id, warehouse_id, material_id)
GROUP BY plant_id, warehouse_id, material_id
