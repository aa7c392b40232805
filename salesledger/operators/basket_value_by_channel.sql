WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
), lines AS (
    SELECT order_id, count(DISTINCT item_id) AS n FROM order_items GROUP BY order_id
)
SELECT country, channel, count(*) AS orders, avg(coalesce(n, 0)) AS mean_lines,
       CAST(sum(order_value) AS DOUBLE) / nullif(count(order_value), 0) AS mean_value
FROM cur JOIN branches USING (branch_id) JOIN states USING (state_id) JOIN countries USING (country_id)
LEFT JOIN lines USING (order_id)
GROUP BY country, channel
