SELECT id_devolucion, fecha_devolucion, cantidad, id_tipo_devolucion, id_pedido FROM devoluciones
