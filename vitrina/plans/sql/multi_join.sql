SELECT c.id_cliente, d.id_direccion, a.usuario
FROM clientes c
JOIN direcciones d ON c.id_cliente = d.id_cliente
JOIN autenticaciones a ON c.id_cliente = a.id_cliente
