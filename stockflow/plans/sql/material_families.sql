WITH RECURSIVE wordings AS (
    SELECT material_id,
        trim(regexp_replace(lower(material_description), ' +', ' ', 'g'), ' ') AS text
    FROM zmm001
), links AS (
    SELECT material_id, 'group ' || pic_number AS link FROM picps
    UNION ALL
    SELECT material_id, if(len(string_split(text, ' ')) >= 5, 'text ' || text, NULL) FROM wordings
), lowest (material_id, family_id) USING KEY (material_id) AS (
    SELECT DISTINCT material_id, material_id FROM links
    UNION ALL
    SELECT links.material_id, min(offers.family_id)
    FROM (SELECT link, min(family_id) AS family_id
          FROM lowest JOIN links USING (material_id) GROUP BY link) AS offers
    JOIN links USING (link)
    JOIN recurring.lowest AS known USING (material_id)
    WHERE offers.family_id < known.family_id
    GROUP BY links.material_id
), families AS (
    SELECT family_id, count(DISTINCT material_id) AS family_size,
        coalesce(sum(unrestricted), 0) AS family_stock
    FROM lowest LEFT JOIN mb52 USING (material_id)
    GROUP BY family_id
)
SELECT material_id, families.* FROM lowest JOIN families USING (family_id)
