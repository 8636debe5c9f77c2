-- Reference result of month_over_month_change, in DuckDB SQL over the raw tables.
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
    FROM g),
ms AS (SELECT anio, mes, sum(subtotal) AS ventas FROM fv GROUP BY anio, mes),
dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL)
, gs AS (SELECT anio, mes, sum(monto) AS gastos FROM fg GROUP BY anio, mes),
anc AS (SELECT anio, anio AS ya, max(mes) AS ma FROM dt GROUP BY anio
        UNION ALL SELECT NULL, max(anio), max(mes) FROM dt),
x AS (SELECT anc.*, CASE WHEN ma = 1 THEN ya - 1 ELSE ya END AS yp, CASE WHEN ma = 1 THEN 12 ELSE ma - 1 END AS mp FROM anc)
SELECT x.anio::INTEGER AS anio, x.ya::INTEGER AS anio_ancla, x.ma::INTEGER AS mes_ancla,
       s1.ventas::DECIMAL(18,2) AS ventas_act, s0.ventas::DECIMAL(18,2) AS ventas_ant,
       (CASE WHEN ((CASE WHEN (s1.ventas) IS NULL AND (s0.ventas) IS NULL THEN NULL ELSE coalesce(s1.ventas, 0) - coalesce(s0.ventas, 0) END)) IS NULL THEN NULL WHEN (s0.ventas) IS NULL OR (s0.ventas) = 0 THEN 0.0 ELSE ((CASE WHEN (s1.ventas) IS NULL AND (s0.ventas) IS NULL THEN NULL ELSE coalesce(s1.ventas, 0) - coalesce(s0.ventas, 0) END))::DOUBLE / (s0.ventas)::DOUBLE END) AS var_ventas,
       g1.gastos::DECIMAL(18,2) AS gastos_act, g0.gastos::DECIMAL(18,2) AS gastos_ant,
       (CASE WHEN ((CASE WHEN (g1.gastos) IS NULL AND (g0.gastos) IS NULL THEN NULL ELSE coalesce(g1.gastos, 0) - coalesce(g0.gastos, 0) END)) IS NULL THEN NULL WHEN (g0.gastos) IS NULL OR (g0.gastos) = 0 THEN 0.0 ELSE ((CASE WHEN (g1.gastos) IS NULL AND (g0.gastos) IS NULL THEN NULL ELSE coalesce(g1.gastos, 0) - coalesce(g0.gastos, 0) END))::DOUBLE / (g0.gastos)::DOUBLE END) AS var_gastos
FROM x
LEFT JOIN ms s1 ON s1.anio = x.ya AND s1.mes = x.ma LEFT JOIN ms s0 ON s0.anio = x.yp AND s0.mes = x.mp
LEFT JOIN gs g1 ON g1.anio = x.ya AND g1.mes = x.ma LEFT JOIN gs g0 ON g0.anio = x.yp AND g0.mes = x.mp
