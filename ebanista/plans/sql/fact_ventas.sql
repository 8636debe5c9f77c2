-- Reference result of fact_ventas, in DuckDB SQL over the raw tables.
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
SELECT detalle_venta_id, (year(fecha) * 10000 + month(fecha) * 100 + day(fecha))::INTEGER AS tiempo_key, cliente_id, producto_id, tipo_venta_id, usuario_id,
       venta_id_oltp, cantidad, precio_unitario::DECIMAL(18,2) AS precio_unitario, subtotal,
       costo_estandar::DECIMAL(18,2) AS costo_estandar, costo_total, margen_bruto,
       CASE WHEN subtotal > 0 THEN (((sign((margen_bruto * 100)::BIGINT) * sign((subtotal * 100)::BIGINT) * ((2 * abs((margen_bruto * 100)::BIGINT) * 10000 + abs((subtotal * 100)::BIGINT)) // (2 * abs((subtotal * 100)::BIGINT)))))::DECIMAL(38,0) / 100)::DECIMAL(18,2) ELSE 0 END::DECIMAL(18,2) AS pct_margen
FROM fv
