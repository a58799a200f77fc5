-- uses: backfill_materials, first_categories
SELECT material_id, coalesce(monos_category, 'NOT MONO') AS monos_category,
    first_categories.monos_category IS NULL AS added
FROM first_categories FULL JOIN backfill_materials USING (material_id)
