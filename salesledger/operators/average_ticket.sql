WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
SELECT branch_id, channel, count(*) AS orders,
       CAST(sum(order_value) AS DOUBLE) / count(*) AS avg_value
FROM cur WHERE branch_id IS NOT NULL AND order_value IS NOT NULL
GROUP BY branch_id, channel
