-- Reference result of cash_close, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
g AS (SELECT DISTINCT * FROM gasto),
t AS (
    SELECT v.id AS venta_id, coalesce(sum(coalesce(d.subtotal, d.cantidad * d.precio_unitario)), 0) AS total
    FROM v LEFT JOIN d ON d.venta_id = v.id AND d.cantidad > 0 GROUP BY v.id),
inc AS (SELECT v.fecha, sum(t.total) AS s FROM v JOIN t ON t.venta_id = v.id WHERE v.tipo_venta_id = 1 GROUP BY v.fecha),
outg AS (SELECT fecha, sum(monto) AS s FROM g GROUP BY fecha),
ses AS (SELECT coalesce(inc.fecha, outg.fecha) AS fecha, coalesce(inc.s, 0)::DECIMAL(18,2) AS total_ingresos,
               coalesce(outg.s, 0)::DECIMAL(18,2) AS total_egresos
        FROM inc FULL OUTER JOIN outg ON inc.fecha = outg.fecha)
, r AS (SELECT *, fecha - (row_number() OVER (ORDER BY fecha))::INTEGER AS grp FROM ses WHERE fecha IS NOT NULL),
c2 AS (SELECT *, 2000.00 + sum(total_ingresos - total_egresos) OVER (PARTITION BY grp ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS fin FROM r)
SELECT fecha, (fin - (total_ingresos - total_egresos))::DECIMAL(18,2) AS saldo_inicial, total_ingresos, total_egresos,
       fin::DECIMAL(18,2) AS saldo_final, 'cerrada' AS estado
FROM c2
