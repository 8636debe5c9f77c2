-- Reference result of wholesale_product_scorecard, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
b AS (SELECT DISTINCT * FROM produccion),
c AS (SELECT DISTINCT id, tipo_cliente_id FROM cliente QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
cal AS (SELECT DISTINCT year(f) AS anio, month(f) AS mes FROM (
    SELECT fecha AS f FROM venta UNION SELECT fecha_produccion FROM produccion UNION SELECT fecha FROM movimiento_material
    UNION SELECT fecha FROM gasto) WHERE f IS NOT NULL),
s AS (SELECT d.producto_id, year(v.fecha) AS anio, month(v.fecha) AS mes, d.cantidad, coalesce(d.subtotal, d.cantidad * d.precio_unitario) AS total
      FROM d JOIN v ON v.id = d.venta_id JOIN c ON c.id = v.cliente_id WHERE c.tipo_cliente_id = 2),
now AS (SELECT producto_id, anio, sum(total) AS total FROM s GROUP BY ALL),
before AS (SELECT producto_id, cal.anio, sum(total) AS total FROM s JOIN cal ON cal.anio = s.anio + 1 AND cal.mes = s.mes GROUP BY ALL),
made AS (SELECT producto_id, year(fecha_produccion) AS anio, sum(cantidad_producida) AS u, sum(coalesce(costo_total, costo_materia_prima + mano_de_obra)) AS costo
         FROM b GROUP BY ALL),
sold AS (SELECT producto_id, sum(cantidad) AS u FROM s GROUP BY ALL),
x AS (SELECT p.id, y.anio, now.total AS t, before.total AS a, p.precio_venta_retail::DOUBLE AS p, made.u AS hechas, sold.u AS vendidas,
             CASE WHEN costo IS NULL THEN NULL WHEN coalesce(made.u, 0) = 0 THEN 0 ELSE costo::DOUBLE / made.u END AS real
      FROM producto p CROSS JOIN (SELECT DISTINCT anio FROM cal) y
      LEFT JOIN now ON now.producto_id = p.id AND now.anio = y.anio LEFT JOIN before ON before.producto_id = p.id AND before.anio = y.anio
      LEFT JOIN made ON made.producto_id = p.id AND made.anio = y.anio LEFT JOIN sold ON sold.producto_id = p.id)
SELECT id AS producto_id, anio::INTEGER AS anio, t::DECIMAL(18,2) AS total_ventas, a::DECIMAL(18,2) AS ventas_anio_previo,
       CASE WHEN t IS NULL AND a IS NULL THEN NULL WHEN coalesce(a, 0) = 0 THEN 0 ELSE (coalesce(t, 0) - a)::DOUBLE / a::DOUBLE END AS pct_variacion,
       real AS costo_unitario_real, CASE WHEN p = 0 THEN 0 ELSE (p - coalesce(real, 0)) / p END AS margen_real,
       CASE WHEN hechas IS NOT NULL OR vendidas IS NOT NULL THEN (coalesce(hechas, 0) - coalesce(vendidas, 0))::DOUBLE / 10 END AS stock_vs_reorden
FROM x
