SELECT status, count(*) AS rows
FROM branch_orders
WHERE status IS NULL OR status NOT IN ('Finalizado', 'Pendente', 'Cancelado')
GROUP BY status
