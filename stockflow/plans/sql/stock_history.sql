-- uses: valued_balances
SELECT location_id, material_id, mrp_type, mrp_priority, month_of_stock, stock_quantity,
    stock_value_euro, issued_quantity, issued_value_euro, stock_sp_value_euro
FROM valued_balances
