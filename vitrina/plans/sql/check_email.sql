SELECT id_cliente, correo,
       regexp_full_match(correo, '[A-Za-z\d.-]{1,}@[A-Za-z\d.-]{1,}[.][A-Za-z\d.-]{1,}\n?') AS loose_ok,
       regexp_full_match(correo, '[A-Za-z\d.-]+@[A-Za-z\d.-]+\.[A-Za-z]{2,}\n?') AS strict_ok
FROM clientes
