SELECT i.*,
       CASE WHEN NOT EXISTS (SELECT 1 FROM branch_orders o WHERE o.order_id = i.order_id) THEN 'no_order'
            ELSE 'no_product' END AS reason
FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM branch_orders o WHERE o.order_id = i.order_id)
   OR i.product_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
