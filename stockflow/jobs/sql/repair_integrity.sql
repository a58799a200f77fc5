-- uses: check_foreign_keys, backfill_materials, backfill_similarity_groups, backfill_categories
-- uses: backfill_valuations, backfill_planning
WITH parents (parent, children, gained) AS (
    SELECT 'movement_types', ['mb51'], NULL
    UNION ALL SELECT 'locations', ['mb51', 'mb52', 'mcba', 'zmb25'], NULL
    UNION ALL SELECT 'zfi', ['locations'], NULL
    UNION ALL SELECT 'zmm001', ['mb51', 'mb52', 'mcba', 'zmb25'], count(*)
        FROM backfill_materials WHERE added
    UNION ALL SELECT 'picps', ['zmm001'], count(*) FROM backfill_similarity_groups WHERE added
    UNION ALL SELECT 'monos_categories', ['zmm001'], count(*) FROM backfill_categories WHERE added
    UNION ALL SELECT 'sp99', ['mcba'], count(*) FROM backfill_valuations WHERE added
    UNION ALL SELECT 'zmrp', ['mb52'], count(*) FROM backfill_planning WHERE added
)
SELECT constraint_name, coalesce(sum(child_rows), 0)::BIGINT AS violations_before,
    if(gained IS NULL, violations_before, 0) AS violations_after,
    coalesce(gained, 0) AS parent_rows_added
FROM (SELECT 'fk_' || unnest(children) || '_' || parent AS constraint_name, gained FROM parents)
LEFT JOIN check_foreign_keys USING (constraint_name)
GROUP BY constraint_name, gained
