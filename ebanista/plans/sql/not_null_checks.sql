-- Reference result of not_null_checks, in DuckDB SQL over the raw tables.
SELECT * FROM (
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
) WHERE nulos > 0
