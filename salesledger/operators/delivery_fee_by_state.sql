WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
SELECT s.state_id, CAST(year(c.order_date) AS INTEGER) AS year, s.state,
       count(*) AS deliveries, CAST(sum(c.delivery_fee) AS DECIMAL(38,4)) AS fee_total
FROM cur c
JOIN branches b ON c.branch_id = b.branch_id
JOIN states s ON b.state_id = s.state_id
WHERE c.order_date IS NOT NULL AND c.delivery_fee > 0
GROUP BY s.state_id, 2, s.state
