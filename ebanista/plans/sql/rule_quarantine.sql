-- Reference result of rule_quarantine, in DuckDB SQL over the raw tables.
SELECT * FROM (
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
) WHERE len(reglas) > 0
