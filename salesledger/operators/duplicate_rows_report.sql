SELECT 'branch_orders' AS table_name, (SELECT count(*) FROM branch_orders) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_orders)) AS distinct_rows,
       (SELECT count(*) FROM branch_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branch_orders)) AS repeated_rows
UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL SELECT 'products', (SELECT count(*) FROM products),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL SELECT 'branches', (SELECT count(*) FROM branches),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM branches)),
       (SELECT count(*) FROM branches) - (SELECT count(*) FROM (SELECT DISTINCT * FROM branches))
UNION ALL SELECT 'states', (SELECT count(*) FROM states),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM states)),
       (SELECT count(*) FROM states) - (SELECT count(*) FROM (SELECT DISTINCT * FROM states))
UNION ALL SELECT 'countries', (SELECT count(*) FROM countries),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM countries)),
       (SELECT count(*) FROM countries) - (SELECT count(*) FROM (SELECT DISTINCT * FROM countries))
