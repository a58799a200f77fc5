WITH held AS (
    SELECT DISTINCT reservation_id, material_id
    FROM zmb25 WHERE material_id IS NOT NULL AND is_deleted IS NOT TRUE
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY material_id) AS reservations FROM held
)
SELECT a.material_id AS material_a, b.material_id AS material_b, count(*) AS together,
    a.reservations AS reservations_a, b.reservations AS reservations_b,
    count(*) * (SELECT count(DISTINCT reservation_id) FROM held)
        / (a.reservations * b.reservations) AS lift
FROM counted AS a JOIN counted AS b USING (reservation_id)
WHERE a.material_id < b.material_id
GROUP BY a.material_id, b.material_id, a.reservations, b.reservations
HAVING count(*) >= 3
