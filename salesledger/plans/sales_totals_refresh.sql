-- Current orders paired with their distinct lines, summed per day, branch, status and product.
WITH deliveries AS (
    SELECT branch_id, order_id, received_at, source_file, order_date, status FROM branch_orders
    UNION ALL
    SELECT branch_id, order_id, received_at, source_file, order_date, status FROM closing_corrections
),
current_orders AS (
    SELECT branch_id, order_id, order_date, status FROM deliveries WHERE branch_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_id, order_id ORDER BY received_at DESC, source_file DESC,
                               order_date DESC NULLS LAST, status DESC NULLS LAST) = 1
)
SELECT order_date, branch_id, status, product_id, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(item_value) AS DECIMAL(38, 4)) AS revenue
FROM current_orders JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
