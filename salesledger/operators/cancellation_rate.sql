WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
SELECT branch_id, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       count(*) AS orders, count(*) FILTER (WHERE status = 'Cancelado') AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'Cancelado') AS DOUBLE) / count(*) AS rate
FROM cur WHERE branch_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2, 3
