-- Reference result of warehouse_build, in DuckDB SQL over the raw tables.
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
m AS (SELECT DISTINCT * FROM movimiento_material),
cm AS (SELECT DISTINCT * FROM compra_material),
fi AS (
    SELECT m.id AS movimiento_id, m.fecha, year(m.fecha) AS anio, month(m.fecha) AS mes, m.material_id,
           CASE WHEN m.referencia_tabla = 'compra_material' THEN cm.proveedor_id END AS proveedor_id,
           m.tipo_movimiento, m.cantidad::DECIMAL(18,2) AS cantidad, m.precio_unitario::DECIMAL(18,2) AS precio_unitario,
           m.total_valor::DECIMAL(18,2) AS total_valor, m.referencia_id, m.referencia_tabla, m.notas
    FROM m LEFT JOIN cm ON m.referencia_tabla = 'compra_material' AND cm.id = m.referencia_id),
g AS (SELECT DISTINCT * FROM gasto),
fg AS (
    SELECT g.id AS gasto_id, g.fecha, year(g.fecha) AS anio, month(g.fecha) AS mes, g.categoria_id,
           g.usuario_id, g.monto::DECIMAL(18,2) AS monto, g.detalle, g.comprobante,
           coalesce(g.anio, year(g.fecha)) AS anio_f, coalesce(g.mes, month(g.fecha)) AS mes_f
    FROM g),
dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL),
c AS (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT 'dim_tiempo' AS tabla, count(*)::BIGINT AS filas FROM dt
UNION ALL SELECT 'dim_producto', count(*) FROM producto
UNION ALL SELECT 'dim_cliente', count(*) FROM c
UNION ALL SELECT 'dim_material', count(*) FROM material
UNION ALL SELECT 'dim_proveedor', count(*) FROM proveedor
UNION ALL SELECT 'dim_categoria_gasto', count(*) FROM categoria_gasto
UNION ALL SELECT 'fact_ventas', count(*) FROM fv
UNION ALL SELECT 'fact_produccion', count(*) FROM fp
UNION ALL SELECT 'fact_inventario', count(*) FROM fi
UNION ALL SELECT 'fact_gastos', count(*) FROM fg
