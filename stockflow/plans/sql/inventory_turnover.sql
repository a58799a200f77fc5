-- uses: latest_year
WITH period AS (
    SELECT month_of_stock, count(*) OVER () AS n,
        month_of_stock = max(month_of_stock) OVER () AS closing
    FROM latest_year
), totals AS (
    SELECT plant_id, material_id, n, coalesce(sum(issued_quantity), 0) AS issued_quantity,
        coalesce(sum(stock_quantity), 0) / n AS average_stock,
        coalesce(sum(stock_quantity) FILTER (closing), 0) AS closing_stock
    FROM mcba JOIN period USING (month_of_stock)
    GROUP BY plant_id, material_id, n
)
SELECT * EXCLUDE (n),
    if(average_stock > 0.001, issued_quantity / average_stock, NULL) AS turns,
    if(issued_quantity > 0.001, closing_stock * n / issued_quantity, NULL) AS months_of_cover
FROM totals
