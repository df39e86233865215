WITH facts AS (
    SELECT date_trunc('month', fecha_pedido) AS mes, 1 AS o, total_general AS sold, 0 AS c, NULL AS spent, 0 AS d
    FROM (SELECT DISTINCT id_pedido, fecha_pedido, total_general FROM pedidos)
    UNION ALL SELECT date_trunc('month', fecha_compra), 0, NULL, 1, precio_compra, 0 FROM compras
    UNION ALL SELECT date_trunc('month', fecha_devolucion), 0, NULL, 0, NULL, 1 FROM devoluciones
)
SELECT mes::DATE AS mes, sum(o)::BIGINT AS n_pedidos, coalesce(sum(sold), 0)::DECIMAL(28,2) AS ventas, sum(c)::BIGINT AS n_compras,
       coalesce(sum(spent), 0)::DECIMAL(28,2) AS gasto, sum(d)::BIGINT AS n_devoluciones
FROM facts GROUP BY 1
