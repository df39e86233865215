SELECT id_descuento, descripcion, porcentaje_descuento, fecha_inicio, fecha_fin FROM descuentos
