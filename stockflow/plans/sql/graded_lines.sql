-- uses: reservation_coverage
SELECT *,
    CASE WHEN leftover_stock >= 0 THEN 'covered'
         WHEN leftover_similar_stock >= 0 THEN 'similar' ELSE 'short' END AS grade
FROM reservation_coverage
WHERE corrected_remaining_quantity > 0
