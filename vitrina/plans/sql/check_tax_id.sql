SELECT id_cliente, rfc, regexp_full_match(rfc, '[A-ZÑ&]{3,4}\d{6}[A-Z0-9]{3}\n?') AS ok FROM clientes
