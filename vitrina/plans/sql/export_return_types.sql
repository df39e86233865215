SELECT id_tipo_devolucion, descripcion FROM tipos_devolucion
