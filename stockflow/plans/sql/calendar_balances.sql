-- Monthly balances whose month is a real one, with the first day of that month.
SELECT *, try_cast(month_of_stock || '-01' AS DATE) AS first_day
FROM mcba
WHERE regexp_full_match(month_of_stock, '[0-9]{4}-(0[1-9]|1[0-2])') AND month_of_stock >= '0001'
