-- uses: valued_movements
WITH consumed AS (
    SELECT project, year(entry_date)::INT AS entry_year, material_id,
        round(-sum(euros::DECIMAL(38, 10)), 2)::DOUBLE AS consumed_euro, count(*) AS movements
    FROM valued_movements JOIN movement_types USING (movement_type)
    WHERE is_used_in_reservations AND entry_date IS NOT NULL AND project IS NOT NULL
        AND exchange_rate IS NOT NULL
    GROUP BY ALL
)
SELECT project, entry_year,
    (row_number() OVER (PARTITION BY project, entry_year
                        ORDER BY consumed_euro DESC, material_id))::INT AS value_rank,
    material_id, material_id || ' - ' || coalesce(material_description, '') AS material,
    consumed_euro, movements
FROM consumed LEFT JOIN zmm001 USING (material_id)
WHERE consumed_euro > 0
QUALIFY value_rank <= 20
