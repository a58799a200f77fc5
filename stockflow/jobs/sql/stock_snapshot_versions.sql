-- uses: delivered_stock
WITH snapshots AS (
    SELECT delivery_no, row_number() OVER (ORDER BY delivery_no) AS step
    FROM extract_lines WHERE file_name = 'mb52.csv' GROUP BY delivery_no
), sightings AS (
    SELECT *, 0 AS step FROM mb52
    UNION ALL SELECT * EXCLUDE (delivery_no, is_newest)
        FROM delivered_stock JOIN snapshots USING (delivery_no)
), runs AS (
    SELECT *, step - row_number() OVER (
        PARTITION BY plant_id, warehouse_id, material_id,
            unrestricted, blocked, in_transfer, in_transit
        ORDER BY step) AS run
    FROM sightings
), versions AS (
    SELECT * EXCLUDE (step), min(step) AS first_step, max(step) AS last_step FROM runs GROUP BY ALL
)
SELECT plant_id, warehouse_id, material_id,
    (row_number() OVER (PARTITION BY plant_id, warehouse_id, material_id ORDER BY first_step))::INT
        AS version_no,
    unrestricted, blocked, in_transfer, in_transit,
    started.delivery_no AS from_delivery_no, ended.delivery_no AS to_delivery_no
FROM versions
LEFT JOIN snapshots AS started ON started.step = first_step
LEFT JOIN snapshots AS ended ON ended.step = last_step + 1
