-- Reference result of prior_month_comparison, in DuckDB SQL over the raw tables.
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
, m AS (SELECT DISTINCT anio, mes FROM dt),
x AS (SELECT m.anio, m.mes, c.ventas AS tv, p.ventas AS pv, (CASE WHEN (c.ventas) IS NULL AND (p.ventas) IS NULL THEN NULL ELSE coalesce(c.ventas, 0) - coalesce(p.ventas, 0) END) AS var
      FROM m LEFT JOIN ms c ON c.anio = m.anio AND c.mes = m.mes
      LEFT JOIN ms p ON p.anio * 12 + p.mes = m.anio * 12 + m.mes - 1)
SELECT anio::INTEGER AS anio, mes::INTEGER AS mes, tv::DECIMAL(18,2) AS total_ventas, pv::DECIMAL(18,2) AS venta_mes_anterior,
       var::DECIMAL(18,2) AS variacion, (CASE WHEN (var) IS NULL THEN NULL WHEN (pv) IS NULL OR (pv) = 0 THEN 0.0 ELSE (var)::DOUBLE / (pv)::DOUBLE END) AS pct_variacion, CASE WHEN coalesce((CASE WHEN (var) IS NULL THEN NULL WHEN (pv) IS NULL OR (pv) = 0 THEN 0.0 ELSE (var)::DOUBLE / (pv)::DOUBLE END), 0) >= 0 THEN '▲' ELSE '▼' END AS kpi, CASE WHEN coalesce((CASE WHEN (var) IS NULL THEN NULL WHEN (pv) IS NULL OR (pv) = 0 THEN 0.0 ELSE (var)::DOUBLE / (pv)::DOUBLE END), 0) >= 0 THEN 'Green' ELSE 'Red' END AS kpi_color
FROM x
