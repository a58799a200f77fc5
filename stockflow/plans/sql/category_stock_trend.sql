-- uses: valued_balances, first_categories
WITH months AS (
    SELECT coalesce(monos_category, 'NOT MONO') AS monos_category,
        coalesce(material_group, '0000000') AS material_group, month_of_stock,
        count(DISTINCT material_id) AS materials,
        coalesce(sum(stock_value_euro), 0) AS stock_value_euro
    FROM valued_balances
    LEFT JOIN first_categories USING (material_id)
    LEFT JOIN zmm001 USING (material_id)
    WHERE stock_quantity > 0
    GROUP BY ALL
)
SELECT *, lag(month_of_stock) OVER series AS previous_month,
    lag(stock_value_euro) OVER series AS previous_value_euro
FROM months
WINDOW series AS (PARTITION BY monos_category, material_group ORDER BY month_of_stock)
