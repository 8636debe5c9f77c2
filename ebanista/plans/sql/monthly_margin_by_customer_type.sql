-- Reference result of monthly_margin_by_customer_type, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
c AS (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
fv AS (
    SELECT d.id AS detalle_venta_id, v.fecha AS fecha, year(v.fecha) AS anio, month(v.fecha) AS mes,
           v.cliente_id, d.producto_id, v.tipo_venta_id, v.usuario_id, d.venta_id AS venta_id_oltp,
           d.cantidad::BIGINT AS cantidad, d.precio_unitario,
           coalesce(d.subtotal, d.cantidad * d.precio_unitario)::DECIMAL(18,2) AS subtotal, p.costo_estandar,
           round(p.costo_estandar * d.cantidad, 2)::DECIMAL(18,2) AS costo_total,
           round(coalesce(d.subtotal, d.cantidad * d.precio_unitario) - p.costo_estandar * d.cantidad, 2)::DECIMAL(18,2) AS margen_bruto
    FROM d JOIN v ON d.venta_id = v.id JOIN producto p ON d.producto_id = p.id)
SELECT fv.anio::INTEGER AS anio, fv.mes::INTEGER AS mes, CASE c.tipo_cliente_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Mayorista' END AS tipo_cliente,
       sum(fv.subtotal)::DECIMAL(18,2) AS total_ventas, sum(fv.margen_bruto)::DECIMAL(18,2) AS margen_bruto,
       (CASE WHEN (sum(fv.margen_bruto)) IS NULL THEN NULL WHEN (sum(fv.subtotal)) IS NULL OR (sum(fv.subtotal)) = 0 THEN 0.0 ELSE (sum(fv.margen_bruto))::DOUBLE / (sum(fv.subtotal))::DOUBLE END) AS pct_margen
FROM fv LEFT JOIN c ON c.id = fv.cliente_id
GROUP BY 1, 2, 3
