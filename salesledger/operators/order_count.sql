SELECT count(*) AS orders FROM branch_orders
