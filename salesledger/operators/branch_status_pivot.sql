SELECT branch_id,
       count(*) FILTER (WHERE status = 'Finalizado') AS completed,
       count(*) FILTER (WHERE status = 'Pendente') AS pending,
       count(*) FILTER (WHERE status = 'Cancelado') AS cancelled,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Finalizado', 'Pendente', 'Cancelado')) AS other
FROM branch_orders GROUP BY branch_id
