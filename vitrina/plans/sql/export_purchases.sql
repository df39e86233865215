SELECT id_compra, fecha_compra, precio_compra, id_proveedor FROM compras
