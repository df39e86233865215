SELECT * FROM descuentos WHERE fecha_inicio <= DATE '2024-12-15' AND fecha_fin >= DATE '2024-12-15'
