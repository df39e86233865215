SELECT id_cliente, CASE WHEN telefono IS NULL THEN []::VARCHAR[] ELSE [telefono] END AS telefono FROM clientes
