SELECT id_producto, estado_producto,
       estado_producto IN ('vendido', 'devuelto', 'defectuoso', 'disponible') AS ok
FROM productos
