WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
SELECT co.country, CAST(isodow(c.order_date) AS INTEGER) AS weekday, count(*) AS orders,
       CAST(sum(c.order_value) AS DECIMAL(38,4)) AS revenue
FROM cur c
JOIN branches b ON c.branch_id = b.branch_id
JOIN states s ON b.state_id = s.state_id
JOIN countries co ON s.country_id = co.country_id
WHERE c.order_date IS NOT NULL
GROUP BY co.country, 2
