WITH members AS (
    SELECT material_id, pic_number, unit, count(*) OVER (PARTITION BY pic_number, unit) AS users
    FROM picps JOIN zmm001 USING (material_id)
    WHERE unit IS NOT NULL
)
SELECT material_id, pic_number, unit,
    first_value(unit) OVER (PARTITION BY pic_number ORDER BY users DESC, unit) AS group_unit,
    count(DISTINCT unit) OVER (PARTITION BY pic_number) AS group_units
FROM members
QUALIFY unit <> group_unit
