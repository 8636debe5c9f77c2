-- Reference result of source_ingest, in DuckDB SQL over the raw tables.
SELECT 'cliente' AS tabla, count(*)::BIGINT AS filas FROM cliente
UNION ALL
SELECT 'venta' AS tabla, count(*)::BIGINT AS filas FROM venta
UNION ALL
SELECT 'detalle_venta' AS tabla, count(*)::BIGINT AS filas FROM detalle_venta
UNION ALL
SELECT 'orden_produccion' AS tabla, count(*)::BIGINT AS filas FROM orden_produccion
UNION ALL
SELECT 'produccion' AS tabla, count(*)::BIGINT AS filas FROM produccion
UNION ALL
SELECT 'compra_material' AS tabla, count(*)::BIGINT AS filas FROM compra_material
UNION ALL
SELECT 'movimiento_material' AS tabla, count(*)::BIGINT AS filas FROM movimiento_material
UNION ALL
SELECT 'gasto' AS tabla, count(*)::BIGINT AS filas FROM gasto
UNION ALL
SELECT 'producto' AS tabla, count(*)::BIGINT AS filas FROM producto
UNION ALL
SELECT 'material' AS tabla, count(*)::BIGINT AS filas FROM material
UNION ALL
SELECT 'proveedor' AS tabla, count(*)::BIGINT AS filas FROM proveedor
UNION ALL
SELECT 'categoria_gasto' AS tabla, count(*)::BIGINT AS filas FROM categoria_gasto
