-- Reference result of relationship_checks, in DuckDB SQL over the raw tables.
SELECT 'detalle_venta.venta_id' AS relacion, x.id::BIGINT AS hijo_id, x.venta_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM detalle_venta) x WHERE x.venta_id IS NOT NULL AND x.venta_id NOT IN (SELECT id FROM venta)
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
SELECT 'gasto.categoria_id' AS relacion, x.id::BIGINT AS hijo_id, x.categoria_id::BIGINT AS valor FROM (SELECT DISTINCT * FROM gasto) x WHERE x.categoria_id IS NOT NULL AND x.categoria_id NOT IN (SELECT id FROM categoria_gasto)
