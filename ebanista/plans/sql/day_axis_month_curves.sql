-- Reference result of day_axis_month_curves, in DuckDB SQL over the raw tables.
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
    WHERE fecha IS NOT NULL)
, ds AS (SELECT anio, mes, day(fecha) AS dia, sum(subtotal) AS v FROM fv GROUP BY 1, 2, 3),
grid AS (SELECT m.anio, m.mes, r.i AS dia FROM (SELECT DISTINCT anio, mes FROM dt) m CROSS JOIN range(1, 32) r(i))
SELECT grid.anio::INTEGER AS anio, grid.mes::INTEGER AS mes, grid.dia::INTEGER AS dia,
       c.v::DECIMAL(18,2) AS total_ventas_eje_dia, p.v::DECIMAL(18,2) AS venta_mes_anterior_eje_dia
FROM grid LEFT JOIN ds c ON c.anio = grid.anio AND c.mes = grid.mes AND c.dia = grid.dia
LEFT JOIN ds p ON p.anio * 12 + p.mes = grid.anio * 12 + grid.mes - 1 AND p.dia = grid.dia
WHERE c.v IS NOT NULL OR p.v IS NOT NULL
