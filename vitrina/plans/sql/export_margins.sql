SELECT id_margen_ganancia AS id_margen, margen_ganancia AS porcentaje FROM margenes_ganancia
