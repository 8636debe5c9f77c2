-- Reference result of dim_material, in DuckDB SQL over the raw tables.
SELECT id AS material_id, nombre,
       CASE unidad_medida_id WHEN 1 THEN 'planchas' WHEN 2 THEN 'caja' WHEN 3 THEN 'rollos' WHEN 4 THEN 'unidades' WHEN 5 THEN 'pares' WHEN 6 THEN 'metros' WHEN 7 THEN 'litros' WHEN 8 THEN 'kilos' END AS unidad_nombre,
       CASE unidad_medida_id WHEN 1 THEN 'pl' WHEN 2 THEN 'cj' WHEN 3 THEN 'rl' WHEN 4 THEN 'und' WHEN 5 THEN 'pr' WHEN 6 THEN 'mt' WHEN 7 THEN 'lt' WHEN 8 THEN 'kg' END AS unidad_abreviatura,
       stock_minimo::DECIMAL(18,2) AS stock_minimo, activo
FROM material
