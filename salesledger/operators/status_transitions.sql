WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY branch_id, order_id
                              ORDER BY received_at ASC, source_file DESC, status DESC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY branch_id, order_id
                              ORDER BY received_at DESC, source_file DESC, status DESC NULLS LAST) AS last_rank,
           min(order_date) OVER (PARTITION BY branch_id, order_id) AS first_date
    FROM branch_orders WHERE branch_id IS NOT NULL
), per_order AS (
    SELECT branch_id, order_id, any_value(first_date) AS order_date,
           max(status) FILTER (WHERE first_rank = 1) AS first_status,
           max(status) FILTER (WHERE last_rank = 1) AS last_status
    FROM ranked GROUP BY branch_id, order_id
)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       first_status, last_status, count(*) AS orders
FROM per_order GROUP BY 1, 2, 3, 4
