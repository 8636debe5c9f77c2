-- Reference result of kpi_table, in DuckDB SQL over the raw tables.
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
, m26 AS (SELECT DISTINCT mes FROM dt WHERE anio = 2026),
ya AS (SELECT (SELECT sum(ventas) FROM ms WHERE anio = 2026) AS tv,
              (SELECT sum(ventas) FROM ms WHERE anio = 2025 AND mes IN (SELECT mes FROM m26)) AS pv
       WHERE EXISTS (SELECT 1 FROM dt WHERE anio = 2026)),
cur AS (SELECT producto_id, sum(subtotal) AS c FROM fv WHERE anio = 2026 GROUP BY producto_id),
prev AS (SELECT producto_id, sum(subtotal) AS p FROM fv WHERE anio = 2025 AND mes IN (SELECT mes FROM m26) GROUP BY producto_id),
pp AS (SELECT p.nombre, sum(cur.c) AS tv, sum(prev.p) AS pv
       FROM cur FULL OUTER JOIN prev ON prev.producto_id = cur.producto_id
       JOIN producto p ON p.id = coalesce(cur.producto_id, prev.producto_id) GROUP BY p.nombre),
allrows AS (SELECT 'anio' AS vista, '2026' AS grupo, tv, pv FROM ya UNION ALL SELECT 'producto', nombre, tv, pv FROM pp)
SELECT vista, grupo, tv::DECIMAL(18,2) AS total_ventas, pv::DECIMAL(18,2) AS ventas_anio_previo,
       (CASE WHEN (tv) IS NULL AND (pv) IS NULL THEN NULL ELSE coalesce(tv, 0) - coalesce(pv, 0) END)::DECIMAL(18,2) AS variacion, (CASE WHEN ((CASE WHEN (tv) IS NULL AND (pv) IS NULL THEN NULL ELSE coalesce(tv, 0) - coalesce(pv, 0) END)) IS NULL THEN NULL WHEN (pv) IS NULL OR (pv) = 0 THEN 0.0 ELSE ((CASE WHEN (tv) IS NULL AND (pv) IS NULL THEN NULL ELSE coalesce(tv, 0) - coalesce(pv, 0) END))::DOUBLE / (pv)::DOUBLE END) AS pct_variacion,
       CASE WHEN coalesce((CASE WHEN ((CASE WHEN (tv) IS NULL AND (pv) IS NULL THEN NULL ELSE coalesce(tv, 0) - coalesce(pv, 0) END)) IS NULL THEN NULL WHEN (pv) IS NULL OR (pv) = 0 THEN 0.0 ELSE ((CASE WHEN (tv) IS NULL AND (pv) IS NULL THEN NULL ELSE coalesce(tv, 0) - coalesce(pv, 0) END))::DOUBLE / (pv)::DOUBLE END), 0) >= 0 THEN '▲' ELSE '▼' END AS kpi, CASE WHEN coalesce((CASE WHEN ((CASE WHEN (tv) IS NULL AND (pv) IS NULL THEN NULL ELSE coalesce(tv, 0) - coalesce(pv, 0) END)) IS NULL THEN NULL WHEN (pv) IS NULL OR (pv) = 0 THEN 0.0 ELSE ((CASE WHEN (tv) IS NULL AND (pv) IS NULL THEN NULL ELSE coalesce(tv, 0) - coalesce(pv, 0) END))::DOUBLE / (pv)::DOUBLE END), 0) >= 0 THEN 'Green' ELSE 'Red' END AS kpi_color
FROM allrows
