SELECT id_direccion_proveedor AS id_direccion, estado, municipio, localidad, calle, codigo_postal, descripcion_adicional
FROM direcciones_proveedores
