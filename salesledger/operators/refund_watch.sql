WITH deliveries AS (SELECT * FROM branch_orders UNION ALL BY NAME SELECT * FROM closing_corrections),
refunds AS (
  SELECT c.branch_id, c.order_id, min(c.received_at) AS refund
  FROM deliveries c JOIN deliveries f USING (branch_id, order_id)
  WHERE c.status = 'Cancelado' AND f.status = 'Finalizado' AND c.received_at > f.received_at
  GROUP BY ALL),
valued AS (
  SELECT branch_id, order_id, refund, max(order_value) AS value
  FROM refunds JOIN deliveries USING (branch_id, order_id)
  WHERE status = 'Finalizado' AND received_at < refund
  GROUP BY ALL)
SELECT branch_id, year(refund) AS year, month(refund) AS month, count(*) AS refunds, sum(value) AS refunded_value
FROM valued GROUP BY ALL
