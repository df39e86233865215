WITH o AS (SELECT DISTINCT id_pedido, fecha_pedido, total_general FROM pedidos),
     c AS (SELECT id_descuento, fecha_inicio, fecha_fin, greatest(coalesce(fecha_fin - fecha_inicio + 1, 0), 0)::INTEGER AS dias FROM descuentos)
SELECT id_descuento, dias,
       (SELECT count(*) FROM o WHERE dias > 0 AND fecha_pedido BETWEEN fecha_inicio AND fecha_fin) AS n_pedidos,
       coalesce((SELECT sum(total_general) FROM o WHERE dias > 0 AND fecha_pedido BETWEEN fecha_inicio AND fecha_fin), 0)::DECIMAL(28,2) AS ventas,
       (SELECT count(*) FROM o WHERE fecha_pedido >= fecha_inicio - dias AND fecha_pedido < fecha_inicio) AS n_pedidos_antes,
       coalesce((SELECT sum(total_general) FROM o WHERE fecha_pedido >= fecha_inicio - dias AND fecha_pedido < fecha_inicio), 0)::DECIMAL(28,2) AS ventas_antes
FROM c
