-- Reference result of customer_drill, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
fv AS (
    SELECT d.id AS detalle_venta_id, v.fecha AS fecha, year(v.fecha) AS anio, month(v.fecha) AS mes,
           v.cliente_id, d.producto_id, v.tipo_venta_id, v.usuario_id, d.venta_id AS venta_id_oltp,
           d.cantidad::BIGINT AS cantidad, d.precio_unitario,
           coalesce(d.subtotal, d.cantidad * d.precio_unitario)::DECIMAL(18,2) AS subtotal, p.costo_estandar,
           round(p.costo_estandar * d.cantidad, 2)::DECIMAL(18,2) AS costo_total,
           round(coalesce(d.subtotal, d.cantidad * d.precio_unitario) - p.costo_estandar * d.cantidad, 2)::DECIMAL(18,2) AS margen_bruto
    FROM d JOIN v ON d.venta_id = v.id JOIN producto p ON d.producto_id = p.id),
c AS (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
, j AS (SELECT fv.*, CASE c.tipo_cliente_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Mayorista' END AS tipo_cliente, c.nombre AS cliente FROM fv LEFT JOIN c ON c.id = fv.cliente_id)
SELECT (CASE grouping(tipo_cliente, cliente) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END)::INTEGER AS nivel, tipo_cliente, cliente,
       sum(subtotal)::DECIMAL(18,2) AS total_ventas, sum(cantidad)::BIGINT AS total_unidades,
       (CASE WHEN (sum(margen_bruto)) IS NULL THEN NULL WHEN (sum(subtotal)) IS NULL OR (sum(subtotal)) = 0 THEN 0.0 ELSE (sum(margen_bruto))::DOUBLE / (sum(subtotal))::DOUBLE END) AS pct_margen
FROM j GROUP BY GROUPING SETS ((tipo_cliente, cliente), (tipo_cliente), ())
