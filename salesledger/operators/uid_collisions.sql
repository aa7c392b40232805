WITH pairs AS (
    SELECT concat_ws('-', CAST(o.order_id AS VARCHAR), CAST(i.item_id AS VARCHAR),
                     strftime(o.order_date, '%Y-%m-%d')) AS uid, o.branch_id
    FROM branch_orders o JOIN order_items i ON o.order_id = i.order_id
)
SELECT uid, count(DISTINCT branch_id) AS branches, count(*) AS pairs
FROM pairs GROUP BY uid HAVING count(DISTINCT branch_id) >= 2
