WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
, monthly AS (
    SELECT branch_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
           count(*) AS orders, CAST(sum(order_value) AS DECIMAL(38,4)) AS revenue
    FROM cur WHERE branch_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT m.branch_id, m.year, m.month, b.branch, m.orders, m.revenue
FROM monthly m LEFT JOIN branches b ON m.branch_id = b.branch_id
