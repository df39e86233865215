SELECT id_pedido, fecha_pedido, id_cliente, id_tiempo_llegada AS id_tiempos_entrega FROM pedidos
