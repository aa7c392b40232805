SELECT o.branch_id, o.order_id, o.channel, o.order_date, o.order_value, o.delivery_address,
       o.delivery_fee, o.status, i.item_id, i.product_id, i.quantity, i.item_value, i.note,
       concat_ws('-', CAST(o.order_id AS VARCHAR), CAST(i.item_id AS VARCHAR),
                 strftime(o.order_date, '%Y-%m-%d')) AS uid,
       CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month
FROM branch_orders o JOIN order_items i ON o.order_id = i.order_id
