-- Reference result of unique_checks, in DuckDB SQL over the raw tables.
SELECT 'cliente' AS tabla, 'id' AS columna, id::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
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
SELECT 'orden_produccion' AS tabla, 'numero_orden' AS columna, numero_orden::VARCHAR AS valor, count(*)::BIGINT AS veces FROM (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1) WHERE numero_orden IS NOT NULL GROUP BY numero_orden HAVING count(*) > 1
