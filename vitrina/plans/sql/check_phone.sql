SELECT id_cliente, telefono, regexp_full_match(telefono, '(\+\d{1,3}[- ]?)?\d{10}\n?') AS ok FROM clientes
