WITH first_address AS (
    SELECT estado, municipio FROM direcciones_proveedores ORDER BY id_direccion_proveedor LIMIT 1
)
SELECT d.* FROM direcciones_proveedores d, first_address f
WHERE d.estado = f.estado AND d.municipio = f.municipio
