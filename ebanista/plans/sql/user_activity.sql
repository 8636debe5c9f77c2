-- Reference result of user_activity, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
o AS (SELECT DISTINCT id, responsable_id FROM orden_produccion QUALIFY rank() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
f AS (
    SELECT v.usuario_id AS u, year(v.fecha) AS anio, v.id AS venta_id, coalesce(d.subtotal, d.cantidad * d.precio_unitario) AS total,
           coalesce(d.subtotal, d.cantidad * d.precio_unitario) - p.costo_estandar * d.cantidad AS margen, 0 AS unidades, 0 AS gasto
    FROM d JOIN v ON v.id = d.venta_id JOIN producto p ON p.id = d.producto_id
    UNION ALL
    SELECT o.responsable_id, year(b.fecha_produccion), NULL, 0, 0, b.cantidad_producida, 0
    FROM (SELECT DISTINCT * FROM produccion) b LEFT JOIN o ON o.id = b.orden_produccion_id
    UNION ALL
    SELECT usuario_id, year(fecha), NULL, 0, 0, 0, monto FROM (SELECT DISTINCT * FROM gasto))
SELECT usuario.id AS usuario_id, anio::INTEGER AS anio, nombre, rol, count(DISTINCT venta_id) AS ventas, sum(total)::DECIMAL(18,2) AS total_ventas,
       sum(margen)::DECIMAL(18,2) AS margen_bruto, sum(unidades)::BIGINT AS unidades_producidas, sum(gasto)::DECIMAL(18,2) AS total_gastos
FROM f LEFT JOIN usuario ON usuario.id = f.u GROUP BY usuario.id, anio, nombre, rol
