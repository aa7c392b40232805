WITH placed AS (SELECT DISTINCT * FROM order_times WHERE ordered_at IS NOT NULL),
numbered AS (SELECT *, isodow(ordered_at)::INT AS weekday, hour(ordered_at)::INT AS hour, ordered_at::DATE AS day FROM placed),
opened AS (
  SELECT a.branch_id, a.ordered_at, count(*) AS open
  FROM (SELECT DISTINCT branch_id, ordered_at FROM placed) a JOIN placed b
    ON a.branch_id IS NOT DISTINCT FROM b.branch_id AND b.ordered_at <= a.ordered_at AND b.ready_at > a.ordered_at
  GROUP BY ALL),
days AS (SELECT branch_id, weekday, count(DISTINCT day) AS days FROM numbered GROUP BY ALL)
SELECT n.branch_id, n.weekday, n.hour, count(*) AS orders, count(*) / first(d.days) AS orders_per_day, coalesce(max(o.open), 0) AS peak_open
FROM numbered n
JOIN days d ON n.branch_id IS NOT DISTINCT FROM d.branch_id AND n.weekday = d.weekday
LEFT JOIN opened o ON n.branch_id IS NOT DISTINCT FROM o.branch_id AND n.ordered_at = o.ordered_at
GROUP BY n.branch_id, n.weekday, n.hour
