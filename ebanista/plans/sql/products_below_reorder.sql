-- Reference result of products_below_reorder, in DuckDB SQL over the raw tables.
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
dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL)
, months AS (SELECT DISTINCT anio, mes FROM dt),
pr AS (SELECT anio, mes, producto_id, sum(cantidad_producida) AS q FROM fp GROUP BY 1, 2, 3),
so AS (SELECT anio, mes, producto_id, sum(cantidad) AS q FROM fv GROUP BY 1, 2, 3)
SELECT months.anio::INTEGER AS anio, months.mes::INTEGER AS mes,
       count(*) FILTER (WHERE coalesce(pr.q, 0) - coalesce(so.q, 0) < 10)::BIGINT AS productos_bajo_reorden
FROM months CROSS JOIN producto p
LEFT JOIN pr ON pr.anio = months.anio AND pr.mes = months.mes AND pr.producto_id = p.id
LEFT JOIN so ON so.anio = months.anio AND so.mes = months.mes AND so.producto_id = p.id
GROUP BY months.anio, months.mes
