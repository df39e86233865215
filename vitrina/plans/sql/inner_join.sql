SELECT p.id_proveedor, p.nombre_proveedor, d.id_direccion_proveedor, d.estado, d.municipio
FROM proveedores p JOIN direcciones_proveedores d ON p.id_proveedor = d.id_proveedor
