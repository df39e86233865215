WITH ids AS (SELECT id_tipo_devolucion AS t FROM tipos_devolucion UNION SELECT id_tipo_devolucion FROM devoluciones)
SELECT t AS id_tipo_devolucion,
       (SELECT descripcion FROM tipos_devolucion WHERE id_tipo_devolucion = t) AS descripcion,
       (SELECT count(*) FROM devoluciones WHERE id_tipo_devolucion IS NOT DISTINCT FROM t) AS n_devoluciones,
       coalesce((SELECT sum(cantidad) FROM devoluciones WHERE id_tipo_devolucion IS NOT DISTINCT FROM t), 0)::BIGINT AS unidades,
       (SELECT count(DISTINCT p.id_pedido) FROM pedidos p JOIN devoluciones d USING (id_pedido) WHERE d.id_tipo_devolucion IS NOT DISTINCT FROM t) AS n_pedidos,
       coalesce((SELECT sum(total_general) FROM (SELECT DISTINCT p.id_pedido, p.total_general FROM pedidos p JOIN devoluciones d USING (id_pedido)
                 WHERE d.id_tipo_devolucion IS NOT DISTINCT FROM t)), 0)::DECIMAL(28,2) AS valor
FROM ids
