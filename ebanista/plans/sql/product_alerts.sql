-- Reference result of product_alerts, in DuckDB SQL over the raw tables.
WITH ps AS (WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
b AS (SELECT DISTINCT * FROM produccion)
, pr AS (SELECT producto_id, sum(cantidad_producida) AS s FROM b GROUP BY producto_id),
so AS (SELECT producto_id, sum(cantidad) AS s FROM d WHERE cantidad > 0 AND venta_id IN (SELECT id FROM v) GROUP BY producto_id)
SELECT p.id AS producto_id, coalesce(pr.s, 0)::BIGINT AS producido, coalesce(so.s, 0)::BIGINT AS vendido,
       (coalesce(pr.s, 0) - coalesce(so.s, 0))::BIGINT AS cantidad_disponible, 0::INTEGER AS cantidad_reservada, 5::INTEGER AS punto_reorden
FROM producto p LEFT JOIN pr ON pr.producto_id = p.id LEFT JOIN so ON so.producto_id = p.id)
SELECT p.id AS producto_id, p.nombre, ps.cantidad_disponible, ps.cantidad_reservada, ps.punto_reorden,
       CASE WHEN ps.cantidad_disponible = 0 THEN 'SIN STOCK' WHEN ps.cantidad_disponible <= ps.punto_reorden THEN 'STOCK BAJO' ELSE 'OK' END AS estado
FROM producto p JOIN ps ON ps.producto_id = p.id WHERE p.activo
