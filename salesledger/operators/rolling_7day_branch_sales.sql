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
    SELECT branch_id, order_date, count(*) AS orders,
           CAST(coalesce(sum(order_value), 0) AS DECIMAL(38,4)) AS revenue
    FROM cur WHERE branch_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY branch_id, order_date
)
SELECT branch_id, order_date,
       CAST(sum(orders) OVER w AS BIGINT) AS orders_7d,
       CAST(sum(revenue) OVER w AS DECIMAL(38,4)) AS revenue_7d
FROM daily
WINDOW w AS (PARTITION BY branch_id ORDER BY order_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
