WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
)
, lines AS (
    SELECT order_id, CAST(sum(item_value) AS DECIMAL(38,4)) AS lines_total
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id
)
SELECT c.branch_id, c.order_id, c.order_value, c.delivery_fee, l.lines_total,
       CAST(c.order_value - c.delivery_fee - l.lines_total AS DECIMAL(38,4)) AS difference
FROM cur c JOIN lines l ON c.order_id = l.order_id
