WITH lines AS (
  SELECT *, item_value::DOUBLE / quantity AS unit_price FROM (SELECT DISTINCT * FROM order_items)
  WHERE product_id IS NOT NULL AND item_value IS NOT NULL AND quantity >= 1),
usual AS (SELECT product_id, median(unit_price) AS usual_price FROM lines GROUP BY ALL)
SELECT order_id, item_id, product_id, quantity, item_value, received_at, unit_price, usual_price
FROM lines JOIN usual USING (product_id)
WHERE usual_price > 0 AND (unit_price < usual_price / 2 OR unit_price > 2 * usual_price)
