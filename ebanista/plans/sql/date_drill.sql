-- Reference result of date_drill, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
fv AS (
    SELECT d.id AS detalle_venta_id, v.fecha AS fecha, year(v.fecha) AS anio, month(v.fecha) AS mes,
           v.cliente_id, d.producto_id, v.tipo_venta_id, v.usuario_id, d.venta_id AS venta_id_oltp,
           d.cantidad::BIGINT AS cantidad, d.precio_unitario,
           coalesce(d.subtotal, d.cantidad * d.precio_unitario)::DECIMAL(18,2) AS subtotal, p.costo_estandar,
           round(p.costo_estandar * d.cantidad, 2)::DECIMAL(18,2) AS costo_total,
           round(coalesce(d.subtotal, d.cantidad * d.precio_unitario) - p.costo_estandar * d.cantidad, 2)::DECIMAL(18,2) AS margen_bruto
    FROM d JOIN v ON d.venta_id = v.id JOIN producto p ON d.producto_id = p.id)
, j AS (SELECT fv.*, quarter(fecha) AS trimestre, day(fecha) AS dia FROM fv)
SELECT (CASE grouping(anio, trimestre, mes, dia) WHEN 0 THEN 4 WHEN 1 THEN 3 WHEN 3 THEN 2 WHEN 7 THEN 1 ELSE 0 END)::INTEGER AS nivel,
       anio::INTEGER AS anio, trimestre::INTEGER AS trimestre, mes::INTEGER AS mes, dia::INTEGER AS dia,
       sum(subtotal)::DECIMAL(18,2) AS total_ventas, sum(cantidad)::BIGINT AS total_unidades,
       CASE WHEN count(DISTINCT venta_id_oltp) = 0 THEN 0.0 ELSE sum(subtotal)::DOUBLE / count(DISTINCT venta_id_oltp) END AS ticket_promedio
FROM j GROUP BY GROUPING SETS ((anio, trimestre, mes, dia), (anio, trimestre, mes), (anio, trimestre), (anio), ())
