-- Reference result of sales_year_reload, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta)
, h AS (SELECT id, year(fecha) AS anio FROM v),
ln AS (SELECT d.id, h.anio FROM d LEFT JOIN h ON h.id = d.venta_id),
a AS (SELECT anio, count(*) AS ventas FROM h GROUP BY anio),
b AS (SELECT anio, count(*) AS lineas FROM ln GROUP BY anio)
SELECT coalesce(a.anio, b.anio)::INTEGER AS anio, coalesce(a.ventas, 0)::BIGINT AS ventas, coalesce(b.lineas, 0)::BIGINT AS lineas
FROM a FULL OUTER JOIN b ON a.anio IS NOT DISTINCT FROM b.anio
