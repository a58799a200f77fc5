-- uses: latest_year, valued_balances
WITH issued AS (
    SELECT material_id, round(sum(issued_value_euro::DECIMAL(38, 10)), 2) AS euros
    FROM valued_balances JOIN latest_year USING (month_of_stock)
    GROUP BY material_id HAVING euros > 0
), ranked AS (
    SELECT *, row_number() OVER ranking AS value_rank, sum(euros) OVER ranking AS reached,
        sum(euros) OVER () AS total
    FROM issued
    WINDOW ranking AS (ORDER BY euros DESC, material_id)
)
SELECT material_id, euros::DOUBLE AS issued_value_euro, value_rank,
    reached / total AS cumulative_share,
    CASE WHEN reached - euros < 0.8 * total THEN 'A'
         WHEN reached - euros < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
