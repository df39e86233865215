SELECT id_descuento, porcentaje_descuento, porcentaje_descuento BETWEEN 0 AND 100 AS ok FROM descuentos
