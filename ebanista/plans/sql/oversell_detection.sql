-- Reference result of oversell_detection, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
b AS (SELECT DISTINCT * FROM produccion)
, ev AS (SELECT producto_id, fecha_produccion AS fecha, cantidad_producida::BIGINT AS delta FROM b
            UNION ALL SELECT d.producto_id, v.fecha, -d.cantidad::BIGINT FROM d JOIN v ON d.venta_id = v.id WHERE d.cantidad > 0),
daily AS (SELECT producto_id, fecha, sum(delta) AS delta FROM ev WHERE fecha IS NOT NULL GROUP BY producto_id, fecha),
bal AS (SELECT producto_id, fecha, sum(delta) OVER (PARTITION BY producto_id ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS saldo FROM daily)
SELECT producto_id, min(fecha) AS fecha, arg_min(saldo, fecha)::BIGINT AS saldo FROM bal WHERE saldo < 0 GROUP BY producto_id
