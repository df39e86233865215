SELECT id_resena, fecha_resena, comentario, id_cliente, id_producto FROM resenas
