WITH days AS (
    SELECT DISTINCT branch_id, order_date FROM branch_orders
    WHERE branch_id IS NOT NULL AND order_date IS NOT NULL
), spans AS (
    SELECT branch_id, min(order_date) AS first, max(order_date) AS last FROM days GROUP BY branch_id
), expected AS (
    SELECT branch_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS missing_date
    FROM spans
)
SELECT e.branch_id, e.missing_date FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM days d WHERE d.branch_id = e.branch_id AND d.order_date = e.missing_date)
