WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
, yearly AS (
    SELECT branch_id, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(order_value) AS DECIMAL(38,4)) AS revenue
    FROM cur WHERE branch_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT y.branch_id, y.year, y.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(y.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON y.branch_id = p.branch_id AND p.year = y.year - 1
