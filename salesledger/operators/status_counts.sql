SELECT count(*) FILTER (WHERE status = 'Finalizado') AS completed,
       count(*) FILTER (WHERE status = 'Pendente') AS pending,
       count(*) FILTER (WHERE status = 'Cancelado') AS cancelled
FROM branch_orders
