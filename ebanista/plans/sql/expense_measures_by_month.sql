-- Reference result of expense_measures_by_month, in DuckDB SQL over the raw tables.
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
ms AS (SELECT anio, mes, sum(subtotal) AS ventas FROM fv GROUP BY anio, mes)
, ge AS (SELECT fg.anio, fg.mes, sum(fg.monto) AS tg,
             sum(CASE WHEN k.tipo = 'fijo' THEN fg.monto END) AS gf,
             sum(CASE WHEN k.tipo = 'variable' THEN fg.monto END) AS gv
      FROM fg LEFT JOIN categoria_gasto k ON k.id = fg.categoria_id GROUP BY fg.anio, fg.mes)
SELECT coalesce(ge.anio, ms.anio)::INTEGER AS anio, coalesce(ge.mes, ms.mes)::INTEGER AS mes,
       ge.tg::DECIMAL(18,2) AS total_gastos, ge.gf::DECIMAL(18,2) AS gastos_fijos, ge.gv::DECIMAL(18,2) AS gastos_variables,
       ms.ventas::DECIMAL(18,2) AS total_ventas, (CASE WHEN (ge.tg) IS NULL THEN NULL WHEN (ms.ventas) IS NULL OR (ms.ventas) = 0 THEN 0.0 ELSE (ge.tg)::DOUBLE / (ms.ventas)::DOUBLE END) AS gastos_pct_ventas
FROM ge FULL OUTER JOIN ms ON ms.anio = ge.anio AND ms.mes = ge.mes
