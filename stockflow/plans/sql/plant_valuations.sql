-- The plant valuations with their placeholders marked.
SELECT *,
    quantity IS NULL AND unit IS NULL AND total_euro_value IS NULL AND currency IS NULL
        AS placeholder
FROM sp99
