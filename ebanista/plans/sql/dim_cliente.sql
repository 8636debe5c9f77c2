-- Reference result of dim_cliente, in DuckDB SQL over the raw tables.
WITH c AS (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT id AS cliente_id, documento, nombre, coalesce(razon_social, nombre) AS razon_social,
       CASE c.tipo_cliente_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Mayorista' END AS tipo_cliente, direccion, telefono, email,
       limite_credito::DECIMAL(18,2) AS limite_credito, estado, activo
FROM c
