WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
, daily AS (
    SELECT branch_id, order_date, CAST(coalesce(sum(order_value), 0) AS DECIMAL(38,4)) AS revenue
    FROM cur WHERE branch_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY branch_id, order_date
)
SELECT branch_id, order_date, revenue,
       CAST(sum(revenue) OVER (PARTITION BY branch_id ORDER BY order_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS cumulative
FROM daily
