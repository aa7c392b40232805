SELECT * FROM (
    SELECT branch_id, order_id, order_date, received_at, source_file,
           CAST(date_diff('day', order_date, CAST(timezone('UTC', received_at) AS DATE)) AS INTEGER) AS lateness_days
    FROM branch_orders WHERE order_date IS NOT NULL)
WHERE lateness_days > 1
