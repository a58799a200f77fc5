-- uses: backfill_materials
SELECT coalesce(pic_number, material_id) AS pic_number, material_id,
    picps.pic_number IS NULL AS added
FROM picps FULL JOIN backfill_materials USING (material_id)
