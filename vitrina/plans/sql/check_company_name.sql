SELECT id_proveedor, nombre_empresa, regexp_full_match(nombre_empresa, '[a-zA-Z0-9\s]+\n?') AS ok FROM proveedores
