WITH o AS (SELECT DISTINCT id_pedido, id_cliente, fecha_pedido, total_general FROM pedidos)
SELECT c.id_cliente,
       (SELECT count(*) FROM o WHERE o.id_cliente = c.id_cliente) AS n_pedidos,
       coalesce((SELECT sum(total_general) FROM o WHERE o.id_cliente = c.id_cliente), 0)::DECIMAL(28,2) AS total,
       (SELECT min(fecha_pedido) FROM o WHERE o.id_cliente = c.id_cliente) AS primer_pedido,
       (SELECT max(fecha_pedido) FROM o WHERE o.id_cliente = c.id_cliente) AS ultimo_pedido,
       (SELECT count(*) FROM devoluciones d JOIN o USING (id_pedido) WHERE o.id_cliente = c.id_cliente) AS n_devoluciones,
       (SELECT count(*) FROM resenas r WHERE r.id_cliente = c.id_cliente) AS n_resenas
FROM clientes c
