-- Reference result of executive_summary, in DuckDB SQL over the raw tables.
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
b AS (SELECT DISTINCT * FROM produccion),
o AS (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
fp AS (
    SELECT b.id AS produccion_id, b.fecha_produccion AS fecha, year(b.fecha_produccion) AS anio,
           month(b.fecha_produccion) AS mes, b.producto_id, b.destino_id, o.responsable_id AS usuario_id,
           b.orden_produccion_id AS orden_id_oltp, o.numero_orden, b.cantidad_producida::BIGINT AS cantidad_producida,
           b.costo_materia_prima::DECIMAL(18,2) AS costo_materia_prima, b.mano_de_obra::DECIMAL(18,2) AS mano_de_obra,
           coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra)::DECIMAL(18,2) AS costo_total, coalesce(b.costo_unitario, CASE WHEN b.cantidad_producida = 0 THEN 0 ELSE ((sign((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * sign(b.cantidad_producida) * ((2 * abs((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * 100 + abs(b.cantidad_producida)) // (2 * abs(b.cantidad_producida)))))::DECIMAL(38,0) / 10000 END)::DECIMAL(18,4) AS costo_unitario
    FROM b LEFT JOIN o ON o.id = b.orden_produccion_id),
g AS (SELECT DISTINCT * FROM gasto),
fg AS (
    SELECT g.id AS gasto_id, g.fecha, year(g.fecha) AS anio, month(g.fecha) AS mes, g.categoria_id,
           g.usuario_id, g.monto::DECIMAL(18,2) AS monto, g.detalle, g.comprobante,
           coalesce(g.anio, year(g.fecha)) AS anio_f, coalesce(g.mes, month(g.fecha)) AS mes_f
    FROM g),
c AS (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
, mfv AS (SELECT * FROM fv WHERE anio = 2025 AND mes = 12),
cl AS (SELECT mfv.*, coalesce(c.nombre, '') || '|' || coalesce(CASE c.tipo_cliente_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Mayorista' END, '') AS g FROM mfv LEFT JOIN c ON c.id = mfv.cliente_id),
allrows AS (
SELECT 'tarjetas' AS visual, NULL AS grupo, 'total_ventas' AS medida, (sum(subtotal))::DOUBLE AS valor FROM mfv 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'total_unidades' AS medida, (sum(cantidad))::DOUBLE AS valor FROM mfv 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'margen_bruto' AS medida, (sum(margen_bruto))::DOUBLE AS valor FROM mfv 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'pct_margen' AS medida, ((CASE WHEN (sum(margen_bruto)) IS NULL THEN NULL WHEN (sum(subtotal)) IS NULL OR (sum(subtotal)) = 0 THEN 0.0 ELSE (sum(margen_bruto))::DOUBLE / (sum(subtotal))::DOUBLE END))::DOUBLE AS valor FROM mfv 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'costo_produccion' AS medida, (sum(costo_total))::DOUBLE AS valor FROM fp WHERE anio = 2025 AND mes = 12
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'total_gastos' AS medida, (sum(monto))::DOUBLE AS valor FROM fg WHERE anio = 2025 AND mes = 12
UNION ALL
SELECT 'ventas_por_producto' AS visual, p.nombre AS grupo, 'total_ventas' AS medida, (sum(subtotal))::DOUBLE AS valor FROM mfv JOIN producto p ON p.id = mfv.producto_id GROUP BY p.nombre
UNION ALL
SELECT 'ventas_por_tipo_venta' AS visual, CASE tipo_venta_id WHEN 1 THEN 'Contado' WHEN 2 THEN 'Crédito' END AS grupo, 'total_ventas' AS medida, (sum(subtotal))::DOUBLE AS valor FROM mfv GROUP BY 2
UNION ALL
SELECT 'ventas_por_dia' AS visual, strftime(fecha, '%Y-%m-%d') AS grupo, 'total_ventas' AS medida, (sum(subtotal))::DOUBLE AS valor FROM mfv GROUP BY 2
UNION ALL
SELECT 'clientes' AS visual, g AS grupo, 'total_ventas' AS medida, (sum(subtotal))::DOUBLE AS valor FROM cl GROUP BY g
UNION ALL
SELECT 'clientes' AS visual, g AS grupo, 'total_unidades' AS medida, (sum(cantidad))::DOUBLE AS valor FROM cl GROUP BY g
UNION ALL
SELECT 'clientes' AS visual, g AS grupo, 'pct_margen' AS medida, ((CASE WHEN (sum(margen_bruto)) IS NULL THEN NULL WHEN (sum(subtotal)) IS NULL OR (sum(subtotal)) = 0 THEN 0.0 ELSE (sum(margen_bruto))::DOUBLE / (sum(subtotal))::DOUBLE END))::DOUBLE AS valor FROM cl GROUP BY g
)
SELECT * FROM allrows WHERE valor IS NOT NULL
