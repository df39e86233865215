SELECT id_direccion, estado, municipio, localidad, calle, codigo_postal, descripcion_adicional FROM direcciones
