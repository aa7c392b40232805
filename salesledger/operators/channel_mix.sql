WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
, per_channel AS (
    SELECT branch_id, channel, count(*) AS orders, CAST(sum(order_value) AS DECIMAL(38,4)) AS revenue
    FROM cur WHERE branch_id IS NOT NULL GROUP BY branch_id, channel
)
SELECT branch_id, channel, orders, revenue,
       CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY branch_id) AS order_share
FROM per_channel
