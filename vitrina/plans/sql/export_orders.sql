SELECT id_pedido, fecha_pedido, total_pedido, descuento_total, total_general, id_estado_pedido,
       id_tiempo_llegada AS id_tiempos_entrega, id_cliente
FROM pedidos
