-- Reference result of dim_proveedor, in DuckDB SQL over the raw tables.
SELECT id AS proveedor_id, ruc, nombre, contacto, telefono, email, direccion, activo FROM proveedor
