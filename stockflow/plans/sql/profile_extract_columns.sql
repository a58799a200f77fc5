-- uses: judged_fields
SELECT delivery_no, file_name, column_name, count(*) AS fields,
    count(*) FILTER (empty) AS empty_fields,
    count(*) FILTER (fault = 'missing') AS missing_fields,
    count(*) FILTER (fault = 'bad_value') AS bad_value_fields,
    count(*) FILTER (fault = 'too_long') AS too_long_fields
FROM judged_fields
WHERE column_name <> 'movement_id'
GROUP BY ALL
