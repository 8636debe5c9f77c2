-- Reference result of credit_sales_scorecard, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
c AS (SELECT DISTINCT id, tipo_cliente_id FROM cliente QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
cal AS (SELECT DISTINCT year(f) AS anio, month(f) AS mes, year(f) * 12 + month(f) AS i FROM (
    SELECT fecha AS f FROM venta UNION SELECT fecha_produccion FROM produccion UNION SELECT fecha FROM movimiento_material
    UNION SELECT fecha FROM gasto) WHERE f IS NOT NULL),
t AS (SELECT * FROM (VALUES ('Retail'), ('Mayorista'), (NULL)) t(tipo)),
s AS (SELECT CASE c.tipo_cliente_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Mayorista' END AS tipo, year(v.fecha) * 12 + month(v.fecha) AS i, d.producto_id,
             sum(d.cantidad) AS u, sum(coalesce(d.subtotal, d.cantidad * d.precio_unitario)) AS total
      FROM d JOIN v ON v.id = d.venta_id JOIN producto p ON p.id = d.producto_id LEFT JOIN c ON c.id = v.cliente_id
      WHERE v.tipo_venta_id = 2 GROUP BY ALL),
m AS (SELECT tipo, i, sum(total) AS total FROM s GROUP BY ALL),
made AS (SELECT year(fecha_produccion) * 12 + month(fecha_produccion) AS i, producto_id, sum(cantidad_producida) AS u
         FROM (SELECT DISTINCT * FROM produccion) GROUP BY ALL),
low AS (SELECT t.tipo, cal.i, count(*) FILTER (coalesce(made.u, 0) - coalesce(s.u, 0) < 10) AS n
        FROM t CROSS JOIN cal CROSS JOIN producto p
        LEFT JOIN made ON made.i = cal.i AND made.producto_id = p.id
        LEFT JOIN s ON s.i = cal.i AND s.producto_id = p.id AND s.tipo IS NOT DISTINCT FROM t.tipo GROUP BY ALL),
g AS (SELECT year(fecha) * 12 + month(fecha) AS i, sum(monto) AS total FROM (SELECT DISTINCT * FROM gasto) GROUP BY ALL)
SELECT low.tipo AS tipo_cliente, cal.anio::INTEGER AS anio, cal.mes::INTEGER AS mes, m.total::DECIMAL(18,2) AS total_ventas,
       p.total::DECIMAL(18,2) AS venta_mes_anterior, y.total::DECIMAL(18,2) AS ventas_anio_previo,
       CASE WHEN m.total IS NULL AND p.total IS NULL THEN NULL WHEN coalesce(p.total, 0) = 0 THEN 0
            ELSE (coalesce(m.total, 0) - p.total)::DOUBLE / p.total::DOUBLE END AS pct_variacion,
       low.n AS productos_bajo_reorden, g.total::DECIMAL(18,2) AS total_gastos,
       CASE WHEN g.total IS NULL THEN NULL WHEN coalesce(m.total, 0) = 0 THEN 0 ELSE g.total::DOUBLE / m.total::DOUBLE END AS gastos_pct_ventas
FROM low JOIN cal ON cal.i = low.i
LEFT JOIN m ON m.i = cal.i AND m.tipo IS NOT DISTINCT FROM low.tipo
LEFT JOIN m p ON p.i = cal.i - 1 AND p.tipo IS NOT DISTINCT FROM low.tipo
LEFT JOIN m y ON y.i = cal.i - 12 AND y.tipo IS NOT DISTINCT FROM low.tipo
LEFT JOIN g ON g.i = cal.i
