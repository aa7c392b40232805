SELECT product, list_sort(list(product_id)) AS ids, count(*) AS id_count
FROM products GROUP BY product HAVING count(*) >= 2
