WITH refs AS (
    SELECT 'pedidos.id_cliente' AS relacion, r.id_cliente AS v, t.id_cliente AS hit
    FROM pedidos r LEFT JOIN clientes t ON r.id_cliente = t.id_cliente
    UNION ALL
    SELECT 'direcciones.id_cliente', r.id_cliente, t.id_cliente
    FROM direcciones r LEFT JOIN clientes t ON r.id_cliente = t.id_cliente
    UNION ALL
    SELECT 'autenticaciones.id_cliente', r.id_cliente, t.id_cliente
    FROM autenticaciones r LEFT JOIN clientes t ON r.id_cliente = t.id_cliente
    UNION ALL
    SELECT 'resenas.id_cliente', r.id_cliente, t.id_cliente
    FROM resenas r LEFT JOIN clientes t ON r.id_cliente = t.id_cliente
    UNION ALL
    SELECT 'resenas.id_producto', r.id_producto, t.id_producto
    FROM resenas r LEFT JOIN productos t ON r.id_producto = t.id_producto
    UNION ALL
    SELECT 'compras.id_proveedor', r.id_proveedor, t.id_proveedor
    FROM compras r LEFT JOIN proveedores t ON r.id_proveedor = t.id_proveedor
    UNION ALL
    SELECT 'direcciones_proveedores.id_proveedor', r.id_proveedor, t.id_proveedor
    FROM direcciones_proveedores r LEFT JOIN proveedores t ON r.id_proveedor = t.id_proveedor
    UNION ALL
    SELECT 'devoluciones.id_pedido', r.id_pedido, t.id_pedido
    FROM devoluciones r LEFT JOIN (SELECT DISTINCT id_pedido FROM pedidos) t ON r.id_pedido = t.id_pedido
)
SELECT relacion,
       count(v) AS n_refs,
       count(*) FILTER (WHERE v IS NOT NULL AND hit IS NULL) AS n_orphans,
       count(*) FILTER (WHERE v IS NULL) AS n_null
FROM refs GROUP BY relacion
