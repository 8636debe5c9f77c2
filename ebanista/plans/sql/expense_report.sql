-- Reference result of expense_report, in DuckDB SQL over the raw tables.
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
g AS (SELECT DISTINCT * FROM gasto),
fg AS (
    SELECT g.id AS gasto_id, g.fecha, year(g.fecha) AS anio, month(g.fecha) AS mes, g.categoria_id,
           g.usuario_id, g.monto::DECIMAL(18,2) AS monto, g.detalle, g.comprobante,
           coalesce(g.anio, year(g.fecha)) AS anio_f, coalesce(g.mes, month(g.fecha)) AS mes_f
    FROM g)
, mg AS (SELECT fg.*, k.tipo FROM fg LEFT JOIN categoria_gasto k ON k.id = fg.categoria_id WHERE fg.anio = 2025 AND fg.mes = 12),
allrows AS (
SELECT 'tarjetas' AS visual, NULL AS grupo, 'total_gastos' AS medida, (sum(monto))::DOUBLE AS valor FROM mg 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'gastos_fijos' AS medida, (sum(CASE WHEN tipo = 'fijo' THEN monto END))::DOUBLE AS valor FROM mg 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'gastos_variables' AS medida, (sum(CASE WHEN tipo = 'variable' THEN monto END))::DOUBLE AS valor FROM mg 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'gastos_pct_ventas' AS medida, ((CASE WHEN (sum(monto)) IS NULL THEN NULL WHEN ((SELECT sum(subtotal) FROM fv WHERE anio = 2025 AND mes = 12)) IS NULL OR ((SELECT sum(subtotal) FROM fv WHERE anio = 2025 AND mes = 12)) = 0 THEN 0.0 ELSE (sum(monto))::DOUBLE / ((SELECT sum(subtotal) FROM fv WHERE anio = 2025 AND mes = 12))::DOUBLE END))::DOUBLE AS valor FROM mg 
UNION ALL
SELECT 'gastos_por_tipo' AS visual, tipo AS grupo, 'total_gastos' AS medida, (sum(monto))::DOUBLE AS valor FROM mg GROUP BY tipo
)
SELECT * FROM allrows WHERE valor IS NOT NULL
