-- uses: valued_balances
SELECT location_id, material_id, stock_quantity, stock_value_euro, month_of_stock, mrp_priority,
    stock_sp_value_euro, last_movement
FROM valued_balances
QUALIFY month_of_stock = max(month_of_stock) OVER () AND stock_quantity > 0
