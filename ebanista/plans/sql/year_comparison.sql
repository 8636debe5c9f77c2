-- Reference result of year_comparison, in DuckDB SQL over the raw tables.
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
dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL),
ms AS (SELECT anio, mes, sum(subtotal) AS ventas FROM fv GROUP BY anio, mes)
, m25 AS (SELECT DISTINCT mes FROM dt WHERE anio = 2025),
ax AS (SELECT DISTINCT mes FROM dt WHERE EXISTS (SELECT 1 FROM dt WHERE anio = 2025)),
one AS (SELECT 1 AS x),
allrows AS (
SELECT 'tarjetas' AS visual, NULL AS grupo, 'total_ventas' AS medida, ((SELECT sum(ventas) FROM ms WHERE anio = 2025))::DOUBLE AS valor FROM one 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'ventas_anio_previo' AS medida, ((SELECT sum(ms.ventas) FROM ms WHERE ms.anio = 2024 AND ms.mes IN (SELECT mes FROM m25)))::DOUBLE AS valor FROM one 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'venta_mes_anterior' AS medida, ((SELECT sum(ms.ventas) FROM m25 JOIN ms ON ms.anio * 12 + ms.mes = 2025 * 12 + m25.mes - 1))::DOUBLE AS valor FROM one 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'ventas_anio_previo_completo' AS medida, ((SELECT sum(ventas) FROM ms WHERE anio = 2024))::DOUBLE AS valor FROM one 
UNION ALL
SELECT 'kpi_mes' AS visual, m25.mes::VARCHAR AS grupo, 'total_ventas' AS medida, (c.ventas)::DOUBLE AS valor FROM m25 LEFT JOIN ms c ON c.anio = 2025 AND c.mes = m25.mes 
UNION ALL
SELECT 'kpi_mes' AS visual, m25.mes::VARCHAR AS grupo, 'ventas_anio_previo' AS medida, (p.ventas)::DOUBLE AS valor FROM m25 LEFT JOIN ms p ON p.anio = 2024 AND p.mes = m25.mes 
UNION ALL
SELECT 'curvas' AS visual, ax.mes::VARCHAR AS grupo, 'total_ventas_eje_mes' AS medida, (c.ventas)::DOUBLE AS valor FROM ax LEFT JOIN ms c ON c.anio = 2025 AND c.mes = ax.mes 
UNION ALL
SELECT 'curvas' AS visual, ax.mes::VARCHAR AS grupo, 'ventas_previo_eje_mes' AS medida, (p.ventas)::DOUBLE AS valor FROM ax LEFT JOIN ms p ON p.anio = 2024 AND p.mes = ax.mes 
UNION ALL
SELECT 'matriz' AS visual, coalesce(anio::VARCHAR, '') || '|' || coalesce(mes::VARCHAR, '') AS grupo, 'total_ventas' AS medida, (sum(ventas))::DOUBLE AS valor FROM ms GROUP BY CUBE (anio, mes)
)
SELECT * FROM allrows WHERE valor IS NOT NULL
