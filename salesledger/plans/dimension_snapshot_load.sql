SELECT 'products' AS table_name, count(*) AS rows FROM products
UNION ALL SELECT 'branches', count(*) FROM branches
UNION ALL SELECT 'states', count(*) FROM states
UNION ALL SELECT 'countries', count(*) FROM countries
