WITH deliveries AS (SELECT * FROM branch_orders UNION ALL BY NAME SELECT * FROM closing_corrections),
versions AS (SELECT DISTINCT branch_id, order_id, channel, order_date, order_value, delivery_address, delivery_fee, status, source_file, received_at FROM deliveries),
times AS (SELECT DISTINCT branch_id, order_id, received_at FROM versions),
periods AS (SELECT *, lead(received_at) OVER (PARTITION BY branch_id, order_id ORDER BY received_at) AS valid_to FROM times)
SELECT v.*, p.valid_to FROM versions v JOIN periods p
ON v.branch_id IS NOT DISTINCT FROM p.branch_id AND v.order_id IS NOT DISTINCT FROM p.order_id AND v.received_at = p.received_at
