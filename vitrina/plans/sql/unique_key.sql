SELECT id_cliente, correo,
       row_number() OVER (PARTITION BY correo ORDER BY id_cliente) > 1 AS conflict
FROM clientes
