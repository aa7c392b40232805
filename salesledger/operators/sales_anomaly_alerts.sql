WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY branch_id, order_id
            ORDER BY received_at DESC, source_file DESC, channel DESC, order_date DESC,
                     order_value DESC, delivery_address DESC, delivery_fee DESC, status DESC) AS rn
        FROM branch_orders)
    WHERE rn = 1
), daily AS (
    SELECT branch_id, order_date, CAST(coalesce(sum(order_value), 0) AS DECIMAL(38,4)) AS revenue
    FROM cur WHERE branch_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY branch_id, order_date
), hist AS (
    SELECT *, list(CAST(revenue AS DOUBLE)) OVER (
        PARTITION BY branch_id ORDER BY order_date
        RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS history
    FROM daily
), base AS (
    SELECT *, list_aggregate(history, 'median') AS baseline FROM hist WHERE len(history) >= 14
), scored AS (
    SELECT *, list_aggregate(list_transform(history, lambda x: abs(x - baseline)), 'median') AS spread FROM base
)
SELECT branch_id, order_date, revenue, baseline, spread,
       CASE WHEN CAST(revenue AS DOUBLE) > baseline THEN 'high' ELSE 'low' END AS direction
FROM scored
WHERE spread > 0 AND abs(CAST(revenue AS DOUBLE) - baseline) > 4.4478 * spread
