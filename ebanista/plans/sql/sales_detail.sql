-- Reference result of sales_detail, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
c AS (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT d.id AS detalle_venta_id, d.venta_id, v.fecha, c.nombre AS cliente, CASE c.tipo_cliente_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Mayorista' END AS tipo_cliente,
       CASE v.tipo_venta_id WHEN 1 THEN 'Contado' WHEN 2 THEN 'Crédito' END AS tipo_venta, p.nombre AS producto,
       d.cantidad, d.precio_unitario, coalesce(d.subtotal, d.cantidad * d.precio_unitario)::DECIMAL(12,2) AS subtotal, v.usuario_id
FROM d JOIN v ON d.venta_id = v.id JOIN c ON v.cliente_id = c.id JOIN producto p ON d.producto_id = p.id
WHERE d.cantidad > 0 AND c.tipo_cliente_id IN (1, 2) AND v.tipo_venta_id IN (1, 2)
