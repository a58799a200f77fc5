-- The twelve latest months of the stock history.
SELECT DISTINCT month_of_stock FROM mcba ORDER BY month_of_stock DESC LIMIT 12
