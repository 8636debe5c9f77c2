-- Reference result of dim_categoria_gasto, in DuckDB SQL over the raw tables.
SELECT id AS categoria_id, nombre AS categoria, tipo AS tipo_gasto FROM categoria_gasto
