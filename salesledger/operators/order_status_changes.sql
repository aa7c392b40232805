WITH rows AS (
    SELECT DISTINCT * FROM branch_orders WHERE branch_id IS NOT NULL
), ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY branch_id, order_id
                              ORDER BY received_at ASC, source_file DESC, status DESC NULLS LAST) AS first_rank,
           row_number() OVER (PARTITION BY branch_id, order_id
                              ORDER BY received_at DESC, source_file DESC, status DESC NULLS LAST) AS last_rank
    FROM rows
)
SELECT branch_id, order_id, count(*) AS versions,
       max(status) FILTER (WHERE first_rank = 1) AS first_status,
       max(status) FILTER (WHERE last_rank = 1) AS last_status
FROM ranked GROUP BY branch_id, order_id
HAVING count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) >= 2
