WITH days AS (SELECT DISTINCT branch_id, order_date AS d FROM branch_orders WHERE branch_id IS NOT NULL AND order_date IS NOT NULL),
sales AS (
  SELECT DISTINCT branch_id, product_id, order_date AS d FROM branch_orders JOIN order_items USING (order_id)
  WHERE branch_id IS NOT NULL AND order_date IS NOT NULL AND product_id IS NOT NULL),
usual AS (SELECT branch_id, product_id, count(*) AS sale_days, min(d) AS first FROM sales GROUP BY ALL HAVING count(*) >= 10),
spans AS (SELECT branch_id, product_id, sale_days, count(*) AS span FROM usual u JOIN days USING (branch_id) WHERE days.d >= u.first GROUP BY ALL),
bounds AS (SELECT *, lead(d) OVER (PARTITION BY branch_id, product_id ORDER BY d) AS next FROM sales),
gaps AS (
  SELECT b.branch_id, b.product_id, b.d AS sold, min(days.d) AS gap_start, max(days.d) AS gap_end, count(*) AS open_days
  FROM bounds b JOIN days ON b.branch_id = days.branch_id AND days.d > b.d AND (b.next IS NULL OR days.d < b.next) GROUP BY ALL)
SELECT branch_id, product_id, gap_start, gap_end, open_days, sale_days * open_days / span AS expected_days
FROM gaps JOIN spans USING (branch_id, product_id) WHERE sale_days * open_days / span >= 7
