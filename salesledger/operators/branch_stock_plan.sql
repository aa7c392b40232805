WITH latest AS (
  SELECT * FROM branch_orders
  QUALIFY row_number() OVER (PARTITION BY branch_id, order_id ORDER BY received_at DESC, source_file DESC) = 1),
daily AS (
  SELECT branch_id, product_id, order_date, sum(quantity)::DOUBLE AS units
  FROM latest JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
  WHERE order_date > (SELECT max(order_date) FROM branch_orders) - 91 AND status IS DISTINCT FROM 'Cancelado'
    AND quantity BETWEEN 1 AND 100 AND branch_id IN (SELECT branch_id FROM branches) AND product_id IN (SELECT product_id FROM products)
  GROUP BY ALL),
levels AS (SELECT branch_id, product_id, sum(units) / 91 AS daily_mean, sum(units * units) / 91 AS mean_square FROM daily GROUP BY ALL)
SELECT branch_id, product_id, daily_mean, sqrt(mean_square - daily_mean * daily_mean) AS daily_sd,
       7 * daily_mean + 1.645 * sqrt(mean_square - daily_mean * daily_mean) * sqrt(7) AS target_units
FROM levels
