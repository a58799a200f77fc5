-- Reservation lines that still ask for something.
SELECT *, coalesce(delivery_date, required_date) AS due_date
FROM zmb25
WHERE remaining_quantity > 0 AND is_deleted IS NOT TRUE AND is_final_issue IS NOT TRUE
