SELECT * FROM branches b
WHERE NOT EXISTS (SELECT 1 FROM branch_orders o WHERE o.branch_id = b.branch_id)
