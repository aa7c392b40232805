WITH latest AS (
  SELECT * FROM branch_orders
  QUALIFY row_number() OVER (PARTITION BY branch_id, order_id ORDER BY received_at DESC, source_file DESC) = 1),
placed AS (SELECT branch_id, order_id, min(ordered_at) AS t FROM order_times GROUP BY ALL),
hours AS (
  SELECT branch_id, hour(t)::INT AS hour, count(*) AS orders, sum(order_value) AS revenue
  FROM latest JOIN placed USING (branch_id, order_id) WHERE t IS NOT NULL GROUP BY ALL)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY branch_id), 0)::DOUBLE AS revenue_share FROM hours
