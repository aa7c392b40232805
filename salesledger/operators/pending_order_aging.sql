WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
, as_of AS (SELECT max(order_date) AS d FROM branch_orders)
SELECT c.branch_id, c.order_id, c.order_date, c.order_value,
       CAST(date_diff('day', c.order_date, a.d) AS INTEGER) AS age_days
FROM cur c, as_of a
WHERE c.status = 'Pendente' AND c.order_date IS NOT NULL AND c.order_date <= a.d
