WITH shared AS (
    SELECT order_id, count(DISTINCT branch_id) AS branches,
           list_sort(list(DISTINCT branch_id)) AS branch_ids
    FROM branch_orders WHERE branch_id IS NOT NULL
    GROUP BY order_id HAVING count(DISTINCT branch_id) >= 2
)
SELECT s.order_id, s.branches, s.branch_ids,
       (SELECT count(*) FROM order_items i WHERE i.order_id = s.order_id) AS lines
FROM shared s
