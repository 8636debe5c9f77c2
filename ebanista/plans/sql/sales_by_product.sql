-- Reference result of sales_by_product, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta)
, l AS (SELECT * FROM d WHERE cantidad > 0 AND venta_id IN (SELECT id FROM v)),
a AS (SELECT producto_id, sum(cantidad) AS u, sum(coalesce(subtotal, cantidad * precio_unitario)) AS i, sum(precio_unitario) AS sp, count(*) AS n
      FROM l GROUP BY producto_id),
x AS (SELECT a.*, p.nombre, p.costo_estandar, round(a.i - a.u * p.costo_estandar, 2) AS mg FROM a JOIN producto p ON p.id = a.producto_id)
SELECT producto_id, nombre AS producto, u::BIGINT AS unidades, i::DECIMAL(18,2) AS ingresos,
       ((sign((sp * 100)::BIGINT) * sign(n) * ((2 * abs((sp * 100)::BIGINT) * 1 + abs(n)) // (2 * abs(n))))::DECIMAL(38,0) / 100)::DECIMAL(12,2) AS precio_promedio,
       costo_estandar, mg::DECIMAL(18,2) AS margen,
       CASE WHEN i = 0 THEN NULL ELSE (((sign((mg * 100)::BIGINT) * sign((i * 100)::BIGINT) * ((2 * abs((mg * 100)::BIGINT) * 10000 + abs((i * 100)::BIGINT)) // (2 * abs((i * 100)::BIGINT)))))::DECIMAL(38,0) / 100)::DECIMAL(12,2) END AS margen_pct
FROM x
