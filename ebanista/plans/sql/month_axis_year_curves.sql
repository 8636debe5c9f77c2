-- Reference result of month_axis_year_curves, in DuckDB SQL over the raw tables.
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
, grid AS (SELECT y.anio, m.mes FROM (SELECT DISTINCT anio FROM dt) y CROSS JOIN (SELECT DISTINCT mes FROM dt) m)
SELECT grid.anio::INTEGER AS anio, grid.mes::INTEGER AS mes, c.ventas::DECIMAL(18,2) AS total_ventas_eje_mes,
       p.ventas::DECIMAL(18,2) AS ventas_previo_eje_mes
FROM grid LEFT JOIN ms c ON c.anio = grid.anio AND c.mes = grid.mes
LEFT JOIN ms p ON p.anio = grid.anio - 1 AND p.mes = grid.mes
WHERE c.ventas IS NOT NULL OR p.ventas IS NOT NULL
