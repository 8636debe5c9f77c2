-- Reference result of sale_totals, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
t AS (
    SELECT v.id AS venta_id, coalesce(sum(coalesce(d.subtotal, d.cantidad * d.precio_unitario)), 0) AS total
    FROM v LEFT JOIN d ON d.venta_id = v.id AND d.cantidad > 0 GROUP BY v.id)
SELECT venta_id, total::DECIMAL(18,2) AS total_venta FROM t
