SELECT o.branch_id, count(DISTINCT i.product_id) AS distinct_products
FROM branch_orders o JOIN order_items i ON o.order_id = i.order_id
WHERE o.branch_id IS NOT NULL
GROUP BY o.branch_id
