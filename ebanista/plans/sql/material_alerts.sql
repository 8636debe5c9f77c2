-- Reference result of material_alerts, in DuckDB SQL over the raw tables.
WITH m AS (SELECT DISTINCT * FROM movimiento_material),
f AS (SELECT material_id,
              sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END) AS e,
              sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END) AS s
       FROM m GROUP BY material_id),
st AS (SELECT x.id AS material_id, coalesce(f.e, 0)::DECIMAL(18,2) AS entradas, coalesce(f.s, 0)::DECIMAL(18,2) AS salidas,
              (x.stock_actual + coalesce(f.e, 0) - coalesce(f.s, 0))::DECIMAL(18,2) AS stock
       FROM material x LEFT JOIN f ON f.material_id = x.id)
SELECT x.id AS material_id, x.nombre, st.stock, x.stock_minimo, x.unidad_medida_id, pv.nombre AS proveedor_preferido,
       CASE WHEN st.stock = 0 THEN 'SIN STOCK' WHEN st.stock <= x.stock_minimo THEN 'STOCK BAJO' ELSE 'OK' END AS estado
FROM material x JOIN st ON st.material_id = x.id LEFT JOIN proveedor pv ON pv.id = x.proveedor_preferido_id
WHERE x.activo
