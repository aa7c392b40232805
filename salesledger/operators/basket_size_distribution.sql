WITH numbers AS (SELECT DISTINCT order_id FROM branch_orders),
sizes AS (SELECT order_id, count(DISTINCT item_id) AS lines FROM order_items GROUP BY order_id)
SELECT CAST(coalesce(s.lines, 0) AS BIGINT) AS lines, count(*) AS orders
FROM numbers n LEFT JOIN sizes s ON n.order_id = s.order_id
GROUP BY 1
