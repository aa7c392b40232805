WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
holding AS (
    SELECT product_id, count(*) AS holding FROM baskets WHERE product_id IS NOT NULL GROUP BY product_id
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2
)
SELECT p.product_a, p.product_b, p.baskets,
       CAST(p.baskets AS DOUBLE) / n.n AS support,
       CAST(p.baskets AS DOUBLE) / ha.holding AS confidence_ab,
       CAST(p.baskets AS DOUBLE) / hb.holding AS confidence_ba,
       CAST(p.baskets AS DOUBLE) * n.n / (CAST(ha.holding AS DOUBLE) * hb.holding) AS lift
FROM pairs p, n
JOIN holding ha ON ha.product_id = p.product_a
JOIN holding hb ON hb.product_id = p.product_b
WHERE p.baskets >= greatest(2, ceil(0.0005 * n.n))
