-- Reference result of operational_load, in DuckDB SQL over the raw tables.
SELECT 'cliente' AS tabla, (SELECT count(*) FROM cliente)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE NOT (NOT coalesce(estado IN ('activo', 'inactivo', 'moroso'), true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE NOT coalesce(estado IN ('activo', 'inactivo', 'moroso'), true))::BIGINT AS rechazadas
UNION ALL
SELECT 'venta' AS tabla, (SELECT count(*) FROM venta)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT DISTINCT * FROM venta) WHERE NOT (NOT coalesce(total_venta >= 0, true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT DISTINCT * FROM venta) WHERE NOT coalesce(total_venta >= 0, true))::BIGINT AS rechazadas
UNION ALL
SELECT 'detalle_venta' AS tabla, (SELECT count(*) FROM detalle_venta)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT DISTINCT * FROM detalle_venta) WHERE NOT (NOT coalesce(cantidad > 0, true) OR NOT coalesce(precio_unitario >= 0, true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT DISTINCT * FROM detalle_venta) WHERE NOT coalesce(cantidad > 0, true) OR NOT coalesce(precio_unitario >= 0, true))::BIGINT AS rechazadas
UNION ALL
SELECT 'orden_produccion' AS tabla, (SELECT count(*) FROM orden_produccion)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE NOT (NOT coalesce(cantidad_ordenada > 0, true) OR NOT coalesce(estado IN ('planificada', 'en_proceso', 'completada', 'cancelada'), true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE NOT coalesce(cantidad_ordenada > 0, true) OR NOT coalesce(estado IN ('planificada', 'en_proceso', 'completada', 'cancelada'), true))::BIGINT AS rechazadas
UNION ALL
SELECT 'produccion' AS tabla, (SELECT count(*) FROM produccion)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT DISTINCT * FROM produccion) WHERE NOT (NOT coalesce(cantidad_producida > 0, true) OR NOT coalesce(costo_materia_prima >= 0, true) OR NOT coalesce(mano_de_obra >= 0, true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT DISTINCT * FROM produccion) WHERE NOT coalesce(cantidad_producida > 0, true) OR NOT coalesce(costo_materia_prima >= 0, true) OR NOT coalesce(mano_de_obra >= 0, true))::BIGINT AS rechazadas
UNION ALL
SELECT 'compra_material' AS tabla, (SELECT count(*) FROM compra_material)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT DISTINCT * FROM compra_material) WHERE NOT (NOT coalesce(cantidad > 0, true) OR NOT coalesce(precio_unitario >= 0, true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT DISTINCT * FROM compra_material) WHERE NOT coalesce(cantidad > 0, true) OR NOT coalesce(precio_unitario >= 0, true))::BIGINT AS rechazadas
UNION ALL
SELECT 'movimiento_material' AS tabla, (SELECT count(*) FROM movimiento_material)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT DISTINCT * FROM movimiento_material) WHERE NOT (NOT coalesce(tipo_movimiento IN ('entrada', 'salida', 'ajuste'), true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT DISTINCT * FROM movimiento_material) WHERE NOT coalesce(tipo_movimiento IN ('entrada', 'salida', 'ajuste'), true))::BIGINT AS rechazadas
UNION ALL
SELECT 'gasto' AS tabla, (SELECT count(*) FROM gasto)::BIGINT AS leidas, (SELECT count(*) FROM (SELECT DISTINCT * FROM gasto) WHERE NOT (NOT coalesce(monto >= 0, true)))::BIGINT AS aceptadas, (SELECT count(*) FROM (SELECT DISTINCT * FROM gasto) WHERE NOT coalesce(monto >= 0, true))::BIGINT AS rechazadas
