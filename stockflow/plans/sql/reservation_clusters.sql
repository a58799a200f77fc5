WITH RECURSIVE used AS (
    SELECT * FROM zmb25 WHERE is_deleted IS NOT TRUE
), links AS (
    SELECT reservation_id, 'order ' || maintenance_order AS link FROM used
    UNION SELECT reservation_id, 'requisition ' || purchase_requisition FROM used
), lowest (reservation_id, cluster_id) USING KEY (reservation_id) AS (
    SELECT DISTINCT reservation_id, reservation_id FROM used
    UNION ALL
    SELECT links.reservation_id, min(offers.cluster_id)
    FROM (SELECT link, min(cluster_id) AS cluster_id
          FROM lowest JOIN links USING (reservation_id) GROUP BY link) AS offers
    JOIN links USING (link)
    JOIN recurring.lowest AS known USING (reservation_id)
    WHERE offers.cluster_id < known.cluster_id
    GROUP BY links.reservation_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT reservation_id) AS cluster_reservations,
        count(*) FILTER (remaining_quantity > 0 AND is_final_issue IS NOT TRUE)
            AS cluster_open_lines
    FROM lowest JOIN used USING (reservation_id)
    GROUP BY cluster_id
)
SELECT reservation_id, clusters.* FROM lowest JOIN clusters USING (cluster_id)
