-- Reference result of monthly_summary, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
g AS (SELECT DISTINCT * FROM gasto),
t AS (
    SELECT v.id AS venta_id, coalesce(sum(coalesce(d.subtotal, d.cantidad * d.precio_unitario)), 0) AS total
    FROM v LEFT JOIN d ON d.venta_id = v.id AND d.cantidad > 0 GROUP BY v.id)
, gm AS (SELECT coalesce(anio, year(fecha)) AS anio, coalesce(mes, month(fecha)) AS mes, sum(monto) AS s FROM g GROUP BY 1, 2),
sm AS (SELECT year(v.fecha) AS anio, month(v.fecha) AS mes, sum(t.total) AS s FROM v JOIN t ON t.venta_id = v.id GROUP BY 1, 2)
SELECT gm.anio::INTEGER AS anio, gm.mes::INTEGER AS mes, coalesce(sm.s, 0)::DECIMAL(18,2) AS total_ingresos,
       gm.s::DECIMAL(18,2) AS total_gastos, (coalesce(sm.s, 0) - gm.s)::DECIMAL(18,2) AS utilidad_bruta
FROM gm LEFT JOIN sm ON sm.anio = gm.anio AND sm.mes = gm.mes
