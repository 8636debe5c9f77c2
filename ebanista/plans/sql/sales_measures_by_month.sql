-- Reference result of sales_measures_by_month, in DuckDB SQL over the raw tables.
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
SELECT anio::INTEGER AS anio, mes::INTEGER AS mes, sum(subtotal)::DECIMAL(18,2) AS total_ventas,
       sum(cantidad)::BIGINT AS total_unidades, sum(margen_bruto)::DECIMAL(18,2) AS margen_bruto,
       (CASE WHEN (sum(margen_bruto)) IS NULL THEN NULL WHEN (sum(subtotal)) IS NULL OR (sum(subtotal)) = 0 THEN 0.0 ELSE (sum(margen_bruto))::DOUBLE / (sum(subtotal))::DOUBLE END) AS pct_margen, sum(costo_total)::DECIMAL(18,2) AS costo_ventas,
       (CASE WHEN (sum(subtotal)) IS NULL THEN NULL WHEN (count(DISTINCT venta_id_oltp)) IS NULL OR (count(DISTINCT venta_id_oltp)) = 0 THEN 0.0 ELSE (sum(subtotal))::DOUBLE / (count(DISTINCT venta_id_oltp))::DOUBLE END) AS ticket_promedio
FROM fv GROUP BY anio, mes
