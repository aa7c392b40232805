SELECT * FROM branch_orders WHERE status = 'Pendente'
