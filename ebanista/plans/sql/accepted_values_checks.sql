-- Reference result of accepted_values_checks, in DuckDB SQL over the raw tables.
SELECT 'cliente' AS tabla, 'estado' AS columna, estado::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE estado IS NOT NULL AND estado NOT IN ('activo', 'inactivo', 'moroso') GROUP BY estado
UNION ALL
SELECT 'orden_produccion' AS tabla, 'estado' AS columna, estado::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE estado IS NOT NULL AND estado NOT IN ('planificada', 'en_proceso', 'completada', 'cancelada') GROUP BY estado
UNION ALL
SELECT 'movimiento_material' AS tabla, 'tipo_movimiento' AS columna, tipo_movimiento::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT DISTINCT * FROM movimiento_material) WHERE tipo_movimiento IS NOT NULL AND tipo_movimiento NOT IN ('entrada', 'salida', 'ajuste') GROUP BY tipo_movimiento
UNION ALL
SELECT 'categoria_gasto' AS tabla, 'tipo' AS columna, tipo::VARCHAR AS valor, count(*)::BIGINT AS filas FROM (SELECT DISTINCT * FROM categoria_gasto) WHERE tipo IS NOT NULL AND tipo NOT IN ('fijo', 'variable') GROUP BY tipo
