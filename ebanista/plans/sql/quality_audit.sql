-- Reference result of quality_audit, in DuckDB SQL over the raw tables.
WITH fb AS (WITH v AS (SELECT DISTINCT * FROM venta),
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
    UNION ALL SELECT 'fact_gastos', count(*) FROM fg)
SELECT 'filas' AS tipo, tabla AS nombre, filas AS valor FROM fb
UNION ALL SELECT 'fallos', 'unique_checks', (SELECT count(*) FROM (SELECT 'cliente' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'venta' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM venta) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'detalle_venta' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM detalle_venta) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'orden_produccion' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'produccion' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM produccion) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'compra_material' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM compra_material) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'movimiento_material' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM movimiento_material) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'gasto' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM gasto) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'producto' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM producto) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'material' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM material) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'proveedor' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM proveedor) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'categoria_gasto' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM categoria_gasto) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'producto' AS tabla, 'nombre' AS columna, nombre::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM producto) WHERE nombre IS NOT NULL GROUP BY nombre HAVING count(*) > 1
UNION ALL
SELECT 'material' AS tabla, 'nombre' AS columna, nombre::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM material) WHERE nombre IS NOT NULL GROUP BY nombre HAVING count(*) > 1
UNION ALL
SELECT 'categoria_gasto' AS tabla, 'nombre' AS columna, nombre::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM categoria_gasto) WHERE nombre IS NOT NULL GROUP BY nombre HAVING count(*) > 1
UNION ALL
SELECT 'proveedor' AS tabla, 'ruc' AS columna, ruc::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT DISTINCT * FROM proveedor) WHERE ruc IS NOT NULL GROUP BY ruc HAVING count(*) > 1
UNION ALL
SELECT 'cliente' AS tabla, 'documento' AS columna, documento::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE documento IS NOT NULL GROUP BY documento HAVING count(*) > 1
UNION ALL
SELECT 'orden_produccion' AS tabla, 'numero_orden' AS columna, numero_orden::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE numero_orden IS NOT NULL GROUP BY numero_orden HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'fallos', 'not_null_checks', (SELECT count(*) FROM (SELECT * FROM (
SELECT 'venta' AS tabla, 'fecha' AS columna, count(*) FILTER (WHERE fecha IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM venta)
UNION ALL
SELECT 'venta' AS tabla, 'cliente_id' AS columna, count(*) FILTER (WHERE cliente_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM venta)
UNION ALL
SELECT 'venta' AS tabla, 'tipo_venta_id' AS columna, count(*) FILTER (WHERE tipo_venta_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM venta)
UNION ALL
SELECT 'venta' AS tabla, 'total_venta' AS columna, count(*) FILTER (WHERE total_venta IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM venta)
UNION ALL
SELECT 'detalle_venta' AS tabla, 'venta_id' AS columna, count(*) FILTER (WHERE venta_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM detalle_venta)
UNION ALL
SELECT 'detalle_venta' AS tabla, 'producto_id' AS columna, count(*) FILTER (WHERE producto_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM detalle_venta)
UNION ALL
SELECT 'detalle_venta' AS tabla, 'cantidad' AS columna, count(*) FILTER (WHERE cantidad IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM detalle_venta)
UNION ALL
SELECT 'detalle_venta' AS tabla, 'precio_unitario' AS columna, count(*) FILTER (WHERE precio_unitario IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM detalle_venta)
UNION ALL
SELECT 'produccion' AS tabla, 'orden_produccion_id' AS columna, count(*) FILTER (WHERE orden_produccion_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'produccion' AS tabla, 'fecha_produccion' AS columna, count(*) FILTER (WHERE fecha_produccion IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'produccion' AS tabla, 'producto_id' AS columna, count(*) FILTER (WHERE producto_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'produccion' AS tabla, 'cantidad_producida' AS columna, count(*) FILTER (WHERE cantidad_producida IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'produccion' AS tabla, 'costo_materia_prima' AS columna, count(*) FILTER (WHERE costo_materia_prima IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'produccion' AS tabla, 'mano_de_obra' AS columna, count(*) FILTER (WHERE mano_de_obra IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'produccion' AS tabla, 'destino_id' AS columna, count(*) FILTER (WHERE destino_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'orden_produccion' AS tabla, 'numero_orden' AS columna, count(*) FILTER (WHERE numero_orden IS NULL)::BIGINT AS nulos FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'orden_produccion' AS tabla, 'fecha_inicio' AS columna, count(*) FILTER (WHERE fecha_inicio IS NULL)::BIGINT AS nulos FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'orden_produccion' AS tabla, 'producto_id' AS columna, count(*) FILTER (WHERE producto_id IS NULL)::BIGINT AS nulos FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'orden_produccion' AS tabla, 'cantidad_ordenada' AS columna, count(*) FILTER (WHERE cantidad_ordenada IS NULL)::BIGINT AS nulos FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'orden_produccion' AS tabla, 'cantidad_producida' AS columna, count(*) FILTER (WHERE cantidad_producida IS NULL)::BIGINT AS nulos FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'orden_produccion' AS tabla, 'estado' AS columna, count(*) FILTER (WHERE estado IS NULL)::BIGINT AS nulos FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'compra_material' AS tabla, 'fecha' AS columna, count(*) FILTER (WHERE fecha IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM compra_material)
UNION ALL
SELECT 'compra_material' AS tabla, 'material_id' AS columna, count(*) FILTER (WHERE material_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM compra_material)
UNION ALL
SELECT 'compra_material' AS tabla, 'cantidad' AS columna, count(*) FILTER (WHERE cantidad IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM compra_material)
UNION ALL
SELECT 'compra_material' AS tabla, 'precio_unitario' AS columna, count(*) FILTER (WHERE precio_unitario IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM compra_material)
UNION ALL
SELECT 'movimiento_material' AS tabla, 'fecha' AS columna, count(*) FILTER (WHERE fecha IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM movimiento_material)
UNION ALL
SELECT 'movimiento_material' AS tabla, 'material_id' AS columna, count(*) FILTER (WHERE material_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM movimiento_material)
UNION ALL
SELECT 'movimiento_material' AS tabla, 'tipo_movimiento' AS columna, count(*) FILTER (WHERE tipo_movimiento IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM movimiento_material)
UNION ALL
SELECT 'movimiento_material' AS tabla, 'cantidad' AS columna, count(*) FILTER (WHERE cantidad IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM movimiento_material)
UNION ALL
SELECT 'gasto' AS tabla, 'fecha' AS columna, count(*) FILTER (WHERE fecha IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM gasto)
UNION ALL
SELECT 'gasto' AS tabla, 'categoria_id' AS columna, count(*) FILTER (WHERE categoria_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM gasto)
UNION ALL
SELECT 'gasto' AS tabla, 'anio' AS columna, count(*) FILTER (WHERE anio IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM gasto)
UNION ALL
SELECT 'gasto' AS tabla, 'mes' AS columna, count(*) FILTER (WHERE mes IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM gasto)
UNION ALL
SELECT 'gasto' AS tabla, 'monto' AS columna, count(*) FILTER (WHERE monto IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM gasto)
UNION ALL
SELECT 'cliente' AS tabla, 'tipo_cliente_id' AS columna, count(*) FILTER (WHERE tipo_cliente_id IS NULL)::BIGINT AS nulos FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'cliente' AS tabla, 'nombre' AS columna, count(*) FILTER (WHERE nombre IS NULL)::BIGINT AS nulos FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'cliente' AS tabla, 'limite_credito' AS columna, count(*) FILTER (WHERE limite_credito IS NULL)::BIGINT AS nulos FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'cliente' AS tabla, 'saldo_pendiente' AS columna, count(*) FILTER (WHERE saldo_pendiente IS NULL)::BIGINT AS nulos FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'cliente' AS tabla, 'estado' AS columna, count(*) FILTER (WHERE estado IS NULL)::BIGINT AS nulos FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'cliente' AS tabla, 'activo' AS columna, count(*) FILTER (WHERE activo IS NULL)::BIGINT AS nulos FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'producto' AS tabla, 'nombre' AS columna, count(*) FILTER (WHERE nombre IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM producto)
UNION ALL
SELECT 'producto' AS tabla, 'costo_estandar' AS columna, count(*) FILTER (WHERE costo_estandar IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM producto)
UNION ALL
SELECT 'producto' AS tabla, 'precio_venta_retail' AS columna, count(*) FILTER (WHERE precio_venta_retail IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM producto)
UNION ALL
SELECT 'producto' AS tabla, 'precio_venta_mayorista' AS columna, count(*) FILTER (WHERE precio_venta_mayorista IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM producto)
UNION ALL
SELECT 'producto' AS tabla, 'activo' AS columna, count(*) FILTER (WHERE activo IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM producto)
UNION ALL
SELECT 'material' AS tabla, 'nombre' AS columna, count(*) FILTER (WHERE nombre IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM material)
UNION ALL
SELECT 'material' AS tabla, 'unidad_medida_id' AS columna, count(*) FILTER (WHERE unidad_medida_id IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM material)
UNION ALL
SELECT 'material' AS tabla, 'stock_minimo' AS columna, count(*) FILTER (WHERE stock_minimo IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM material)
UNION ALL
SELECT 'material' AS tabla, 'stock_actual' AS columna, count(*) FILTER (WHERE stock_actual IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM material)
UNION ALL
SELECT 'proveedor' AS tabla, 'nombre' AS columna, count(*) FILTER (WHERE nombre IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM proveedor)
UNION ALL
SELECT 'categoria_gasto' AS tabla, 'nombre' AS columna, count(*) FILTER (WHERE nombre IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM categoria_gasto)
UNION ALL
SELECT 'categoria_gasto' AS tabla, 'tipo' AS columna, count(*) FILTER (WHERE tipo IS NULL)::BIGINT AS nulos FROM (SELECT DISTINCT * FROM categoria_gasto)
) WHERE nulos > 0))::BIGINT
UNION ALL SELECT 'fallos', 'relationship_checks', (SELECT count(*) FROM (SELECT 'detalle_venta.venta_id' AS relacion, x.id::BIGINT AS hijo_id, x.venta_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM detalle_venta) x WHERE x.venta_id IS NOT NULL AND x.venta_id NOT IN (SELECT id FROM venta)
UNION ALL
SELECT 'detalle_venta.producto_id' AS relacion, x.id::BIGINT AS hijo_id, x.producto_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM detalle_venta) x WHERE x.producto_id IS NOT NULL AND x.producto_id NOT IN (SELECT id FROM producto)
UNION ALL
SELECT 'venta.cliente_id' AS relacion, x.id::BIGINT AS hijo_id, x.cliente_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM venta) x WHERE x.cliente_id IS NOT NULL AND x.cliente_id NOT IN (SELECT id FROM cliente)
UNION ALL
SELECT 'produccion.orden_produccion_id' AS relacion, x.id::BIGINT AS hijo_id, x.orden_produccion_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM produccion) x WHERE x.orden_produccion_id IS NOT NULL AND x.orden_produccion_id NOT IN (SELECT id FROM orden_produccion)
UNION ALL
SELECT 'produccion.producto_id' AS relacion, x.id::BIGINT AS hijo_id, x.producto_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM produccion) x WHERE x.producto_id IS NOT NULL AND x.producto_id NOT IN (SELECT id FROM producto)
UNION ALL
SELECT 'orden_produccion.producto_id' AS relacion, x.id::BIGINT AS hijo_id, x.producto_id::BIGINT AS valor FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) x WHERE x.producto_id IS NOT NULL AND x.producto_id NOT IN (SELECT id FROM producto)
UNION ALL
SELECT 'compra_material.material_id' AS relacion, x.id::BIGINT AS hijo_id, x.material_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM compra_material) x WHERE x.material_id IS NOT NULL AND x.material_id NOT IN (SELECT id FROM material)
UNION ALL
SELECT 'compra_material.proveedor_id' AS relacion, x.id::BIGINT AS hijo_id, x.proveedor_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM compra_material) x WHERE x.proveedor_id IS NOT NULL AND x.proveedor_id NOT IN (SELECT id FROM proveedor)
UNION ALL
SELECT 'material.proveedor_preferido_id' AS relacion, x.id::BIGINT AS hijo_id, x.proveedor_preferido_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM material) x WHERE x.proveedor_preferido_id IS NOT NULL AND x.proveedor_preferido_id NOT IN (SELECT id FROM proveedor)
UNION ALL
SELECT 'movimiento_material.material_id' AS relacion, x.id::BIGINT AS hijo_id, x.material_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM movimiento_material) x WHERE x.material_id IS NOT NULL AND x.material_id NOT IN (SELECT id FROM material)
UNION ALL
SELECT 'gasto.categoria_id' AS relacion, x.id::BIGINT AS hijo_id, x.categoria_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM gasto) x WHERE x.categoria_id IS NOT NULL AND x.categoria_id NOT IN (SELECT id FROM categoria_gasto)))::BIGINT
UNION ALL SELECT 'fallos', 'accepted_values_checks', (SELECT count(*) FROM (SELECT 'cliente' AS tabla, 'estado' AS columna, estado::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE estado IS NOT NULL AND estado NOT IN ('activo', 'inactivo', 'moroso') GROUP BY estado
UNION ALL
SELECT 'orden_produccion' AS tabla, 'estado' AS columna, estado::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE estado IS NOT NULL AND estado NOT IN ('planificada', 'en_proceso', 'completada', 'cancelada') GROUP BY estado
UNION ALL
SELECT 'movimiento_material' AS tabla, 'tipo_movimiento' AS columna, tipo_movimiento::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT DISTINCT * FROM movimiento_material) WHERE tipo_movimiento IS NOT NULL AND tipo_movimiento NOT IN ('entrada', 'salida', 'ajuste') GROUP BY tipo_movimiento
UNION ALL
SELECT 'categoria_gasto' AS tabla, 'tipo' AS columna, tipo::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT DISTINCT * FROM categoria_gasto) WHERE tipo IS NOT NULL AND tipo NOT IN ('fijo', 'variable') GROUP BY tipo))::BIGINT
UNION ALL SELECT 'fallos', 'rule_quarantine', (SELECT count(*) FROM (SELECT * FROM (
SELECT 'detalle_venta' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(cantidad > 0, true) THEN 'cantidad_positiva' END, CASE WHEN NOT coalesce(precio_unitario >= 0, true) THEN 'precio_no_negativo' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM detalle_venta)
UNION ALL
SELECT 'compra_material' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(cantidad > 0, true) THEN 'cantidad_positiva' END, CASE WHEN NOT coalesce(precio_unitario >= 0, true) THEN 'precio_no_negativo' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM compra_material)
UNION ALL
SELECT 'produccion' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(cantidad_producida > 0, true) THEN 'cantidad_positiva' END, CASE WHEN NOT coalesce(costo_materia_prima >= 0, true) THEN 'costo_no_negativo' END, CASE WHEN NOT coalesce(mano_de_obra >= 0, true) THEN 'costo_no_negativo' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM produccion)
UNION ALL
SELECT 'orden_produccion' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(cantidad_ordenada > 0, true) THEN 'cantidad_positiva' END, CASE WHEN NOT coalesce(estado IN ('planificada', 'en_proceso', 'completada', 'cancelada'), true) THEN 'estado_valido' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'producto' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(costo_estandar >= 0, true) THEN 'precio_no_negativo' END, CASE WHEN NOT coalesce(precio_venta_retail >= 0, true) THEN 'precio_no_negativo' END, CASE WHEN NOT coalesce(precio_venta_mayorista >= 0, true) THEN 'precio_no_negativo' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM producto)
UNION ALL
SELECT 'gasto' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(monto >= 0, true) THEN 'monto_no_negativo' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM gasto)
UNION ALL
SELECT 'venta' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(total_venta >= 0, true) THEN 'monto_no_negativo' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM venta)
UNION ALL
SELECT 'cliente' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(estado IN ('activo', 'inactivo', 'moroso'), true) THEN 'estado_valido' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)
UNION ALL
SELECT 'movimiento_material' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(tipo_movimiento IN ('entrada', 'salida', 'ajuste'), true) THEN 'tipo_valido' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM movimiento_material)
UNION ALL
SELECT 'categoria_gasto' AS tabla, id::BIGINT AS id, list_sort(list_distinct(list_filter([CASE WHEN NOT coalesce(tipo IN ('fijo', 'variable'), true) THEN 'tipo_valido' END], lambda x: x IS NOT NULL))) AS reglas FROM (SELECT DISTINCT * FROM categoria_gasto)
) WHERE len(reglas) > 0))::BIGINT
