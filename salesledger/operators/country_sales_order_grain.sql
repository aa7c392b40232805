WITH located AS (
    SELECT o.*, b.branch, s.state, c.country
    FROM branch_orders o
    JOIN branches b ON o.branch_id = b.branch_id
    JOIN states s ON b.state_id = s.state_id
    JOIN countries c ON s.country_id = c.country_id
)
SELECT country, count(*) AS sales, CAST(round(sum(order_value), 2) AS DECIMAL(38,2)) AS revenue
FROM located GROUP BY country
