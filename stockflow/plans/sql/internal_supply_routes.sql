-- uses: rated_locations
WITH postings AS (
    SELECT plant_id, warehouse_id, material_id, movement_type, entry_date, quantity,
        abs(quantity) AS size, abs(movement_value) * exchange_rate AS euros,
        row_number() OVER (
            PARTITION BY material_id, movement_type, entry_date, quantity ORDER BY movement_id
        ) AS turn
    FROM mb51 LEFT JOIN rated_locations USING (plant_id, warehouse_id)
    WHERE movement_type IN ('301', '311') AND entry_date IS NOT NULL
)
SELECT CASE WHEN got.quantity IS NULL THEN 'not_received'
        WHEN sent.quantity IS NULL THEN 'not_sent' ELSE 'paired' END AS status,
    sent.plant_id AS from_plant_id, sent.warehouse_id AS from_warehouse_id,
    got.plant_id AS to_plant_id, got.warehouse_id AS to_warehouse_id,
    count(*) AS transfers, count(DISTINCT material_id) AS materials,
    max(entry_date) AS last_entry_date,
    sum(sent.euros) AS sent_euro, sum(got.euros) AS received_euro
FROM (FROM postings WHERE quantity < 0) AS sent
FULL JOIN (FROM postings WHERE quantity > 0) AS got
    USING (material_id, movement_type, entry_date, size, turn)
GROUP BY ALL
