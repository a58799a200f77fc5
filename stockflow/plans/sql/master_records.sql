-- The material master with its placeholders marked.
SELECT *,
    material_group = '0000000' AND material_type = '0000'
        AND created_date = DATE '1900-01-01' AND last_change_date = DATE '1900-01-01' AS placeholder
FROM zmm001
