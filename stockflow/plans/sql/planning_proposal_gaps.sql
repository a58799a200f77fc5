-- uses: open_lines
WITH demand AS (
    SELECT warehouse_id, material_id, sum(remaining_quantity) AS open_quantity
    FROM open_lines WHERE warehouse_id IS NOT NULL AND material_id IS NOT NULL
    GROUP BY ALL
), supplied AS (
    SELECT warehouse_id, material_id, mrp_priority, open_quantity,
        coalesce(sum(unrestricted), 0) AS on_hand,
        coalesce(sum(in_transfer), 0) + coalesce(sum(in_transit), 0) AS incoming,
        coalesce(max(proposed_quantity), 0) AS proposed_quantity
    FROM demand
    LEFT JOIN zmrp USING (warehouse_id, material_id)
    LEFT JOIN mb52 USING (warehouse_id, material_id)
    GROUP BY ALL
)
SELECT *, open_quantity - on_hand - incoming - proposed_quantity AS gap
FROM supplied WHERE gap > 0.001
