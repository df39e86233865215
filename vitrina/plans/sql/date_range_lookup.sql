SELECT * FROM pedidos WHERE fecha_pedido BETWEEN DATE '2024-11-01' AND DATE '2024-12-31'
