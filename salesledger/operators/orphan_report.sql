SELECT 'order_without_lines' AS kind, count(*) AS rows FROM branch_orders o
    WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL SELECT 'line_without_order', count(*) FROM order_items i
    WHERE NOT EXISTS (SELECT 1 FROM branch_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'line_null_product', count(*) FROM order_items WHERE product_id IS NULL
UNION ALL SELECT 'line_unknown_product', count(*) FROM order_items i
    WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'order_null_branch', count(*) FROM branch_orders WHERE branch_id IS NULL
UNION ALL SELECT 'order_unknown_branch', count(*) FROM branch_orders o
    WHERE o.branch_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM branches b WHERE b.branch_id = o.branch_id)
UNION ALL SELECT 'branch_null_state', count(*) FROM branches WHERE state_id IS NULL
UNION ALL SELECT 'branch_unknown_state', count(*) FROM branches b
    WHERE b.state_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM states s WHERE s.state_id = b.state_id)
UNION ALL SELECT 'state_unknown_country', count(*) FROM states s
    WHERE NOT EXISTS (SELECT 1 FROM countries c WHERE c.country_id = s.country_id)
