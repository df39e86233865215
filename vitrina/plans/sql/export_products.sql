SELECT id_producto, nombre_producto, modelo, precio, stock, descripcion, estado_producto, id_categoria FROM productos
