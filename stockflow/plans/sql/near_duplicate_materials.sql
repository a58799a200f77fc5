WITH words AS (
    SELECT DISTINCT material_id,
        unnest(regexp_extract_all(lower(material_description), '[^ ,]+')) AS word
    FROM zmm001
), sets AS (
    SELECT material_id, count(*) AS size,
        min(material_id) OVER (PARTITION BY list(word ORDER BY word)) AS leader
    FROM words GROUP BY material_id HAVING count(*) >= 5
), leader_words AS (
    SELECT * FROM sets JOIN words USING (material_id) WHERE material_id = leader
), pairs AS (
    SELECT a.leader AS material_a, b.leader AS material_b,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM leader_words AS a JOIN leader_words AS b ON a.word = b.word AND a.leader < b.leader
    GROUP BY a.leader, b.leader, a.size, b.size
    HAVING similarity >= 0.8
    UNION ALL SELECT leader, material_id, 1 FROM sets WHERE material_id <> leader
)
SELECT pairs.*, coalesce(a.pic_number = b.pic_number, false) AS same_group
FROM pairs
LEFT JOIN picps AS a ON a.material_id = material_a
LEFT JOIN picps AS b ON b.material_id = material_b
