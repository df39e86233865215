SELECT id_compra, strftime(fecha_compra, '%Y-%m-%d') AS fecha_compra, CAST(precio_compra AS VARCHAR) AS precio_compra
FROM compras
