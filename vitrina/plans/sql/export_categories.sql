SELECT id_categoria, nombre_categoria FROM categorias
