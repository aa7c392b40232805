WITH deliveries AS (SELECT * FROM branch_orders UNION ALL BY NAME SELECT * FROM closing_corrections),
closes AS (
  SELECT DISTINCT date_trunc('month', order_date)::DATE AS month_start,
         (date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 1 DAY)::TIMESTAMP AS close
  FROM deliveries WHERE order_date IS NOT NULL),
known AS (SELECT * FROM deliveries WHERE branch_id IS NOT NULL AND order_date IS NOT NULL),
at_close AS (
  SELECT month_start, branch_id, order_id, arg_max(struct_pack(d := order_date, s := status, v := order_value), (received_at, source_file, order_date, coalesce(status, ''), coalesce(order_value, -1e9::DECIMAL(18,4)))) AS last
  FROM closes JOIN known ON received_at::TIMESTAMP < close
  GROUP BY ALL),
finally AS (
  SELECT branch_id, order_id, arg_max(struct_pack(d := order_date, s := status, v := order_value), (received_at, source_file, order_date, coalesce(status, ''), coalesce(order_value, -1e9::DECIMAL(18,4)))) AS last
  FROM known GROUP BY ALL),
both_states AS (
  SELECT branch_id, month_start, last.v AS closed, NULL AS latest FROM at_close
  WHERE last.s = 'Finalizado' AND date_trunc('month', last.d) = month_start
  UNION ALL
  SELECT branch_id, date_trunc('month', last.d), NULL, last.v FROM finally WHERE last.s = 'Finalizado')
SELECT branch_id, year(month_start) AS year, month(month_start) AS month, coalesce(sum(closed), 0) AS closed_revenue,
       coalesce(sum(latest), 0) AS current_revenue, coalesce(sum(latest), 0) - coalesce(sum(closed), 0) AS difference
FROM both_states GROUP BY ALL
