-- Reference result of batch_profitability, in DuckDB SQL over the raw tables.
WITH b AS (SELECT DISTINCT * FROM produccion)
, x AS (SELECT b.*, coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) AS ct, coalesce(b.costo_unitario, CASE WHEN b.cantidad_producida = 0 THEN 0 ELSE ((sign((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * sign(b.cantidad_producida) * ((2 * abs((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * 100 + abs(b.cantidad_producida)) // (2 * abs(b.cantidad_producida)))))::DECIMAL(38,0) / 10000 END)::DECIMAL(18,4) AS cu FROM b)
SELECT x.id AS produccion_id, p.nombre AS producto, x.fecha_produccion, x.cantidad_producida, x.ct::DECIMAL(12,2) AS costo_total,
       round(x.cu, 2)::DECIMAL(10,2) AS costo_unitario,
       round(p.precio_venta_retail - x.cu, 2)::DECIMAL(12,2) AS margen_retail,
       round(p.precio_venta_mayorista - x.cu, 2)::DECIMAL(12,2) AS margen_mayorista
FROM x JOIN producto p ON p.id = x.producto_id
