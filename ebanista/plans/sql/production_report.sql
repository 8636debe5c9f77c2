-- Reference result of production_report, in DuckDB SQL over the raw tables.
WITH b AS (SELECT DISTINCT * FROM produccion),
o AS (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
fp AS (
    SELECT b.id AS produccion_id, b.fecha_produccion AS fecha, year(b.fecha_produccion) AS anio,
           month(b.fecha_produccion) AS mes, b.producto_id, b.destino_id, o.responsable_id AS usuario_id,
           b.orden_produccion_id AS orden_id_oltp, o.numero_orden, b.cantidad_producida::BIGINT AS cantidad_producida,
           b.costo_materia_prima::DECIMAL(18,2) AS costo_materia_prima, b.mano_de_obra::DECIMAL(18,2) AS mano_de_obra,
           coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra)::DECIMAL(18,2) AS costo_total, coalesce(b.costo_unitario, CASE WHEN b.cantidad_producida = 0 THEN 0 ELSE ((sign((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * sign(b.cantidad_producida) * ((2 * abs((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * 100 + abs(b.cantidad_producida)) // (2 * abs(b.cantidad_producida)))))::DECIMAL(38,0) / 10000 END)::DECIMAL(18,4) AS costo_unitario
    FROM b LEFT JOIN o ON o.id = b.orden_produccion_id)
, pd AS (SELECT fp.*, coalesce(p.nombre, '') || '|' || coalesce(CASE fp.destino_id WHEN 1 THEN 'Stock + pedidos' WHEN 2 THEN 'Mayoristas' WHEN 3 THEN 'Stock' WHEN 4 THEN 'Retail' WHEN 5 THEN 'Pedidos finales' END, '') AS g
            FROM fp LEFT JOIN producto p ON p.id = fp.producto_id),
allrows AS (
SELECT 'tarjetas' AS visual, NULL AS grupo, 'unidades_producidas' AS medida, (sum(cantidad_producida))::DOUBLE AS valor FROM fp 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'ordenes_completadas' AS medida, (count(DISTINCT orden_id_oltp))::DOUBLE AS valor FROM fp 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'costo_produccion' AS medida, (sum(costo_total))::DOUBLE AS valor FROM fp 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'costo_unitario_real' AS medida, ((CASE WHEN (sum(costo_total)) IS NULL THEN NULL WHEN (sum(cantidad_producida)) IS NULL OR (sum(cantidad_producida)) = 0 THEN 0.0 ELSE (sum(costo_total))::DOUBLE / (sum(cantidad_producida))::DOUBLE END))::DOUBLE AS valor FROM fp 
UNION ALL
SELECT 'tarjetas', NULL, 'margen_real', (SELECT (CASE WHEN ((SELECT avg(precio_venta_retail::DOUBLE) FROM producto) - (CASE WHEN (sum(costo_total)) IS NULL THEN NULL WHEN (sum(cantidad_producida)) IS NULL OR (sum(cantidad_producida)) = 0 THEN 0.0 ELSE (sum(costo_total))::DOUBLE / (sum(cantidad_producida))::DOUBLE END)) IS NULL THEN NULL WHEN ((SELECT avg(precio_venta_retail::DOUBLE) FROM producto)) IS NULL OR ((SELECT avg(precio_venta_retail::DOUBLE) FROM producto)) = 0 THEN 0.0 ELSE ((SELECT avg(precio_venta_retail::DOUBLE) FROM producto) - (CASE WHEN (sum(costo_total)) IS NULL THEN NULL WHEN (sum(cantidad_producida)) IS NULL OR (sum(cantidad_producida)) = 0 THEN 0.0 ELSE (sum(costo_total))::DOUBLE / (sum(cantidad_producida))::DOUBLE END))::DOUBLE / ((SELECT avg(precio_venta_retail::DOUBLE) FROM producto))::DOUBLE END) FROM fp)::DOUBLE
UNION ALL
SELECT 'por_producto' AS visual, p.nombre AS grupo, 'unidades_producidas' AS medida, (sum(cantidad_producida))::DOUBLE AS valor FROM fp LEFT JOIN producto p ON p.id = fp.producto_id GROUP BY p.nombre
UNION ALL
SELECT 'por_producto' AS visual, p.nombre AS grupo, 'costo_produccion' AS medida, (sum(costo_total))::DOUBLE AS valor FROM fp LEFT JOIN producto p ON p.id = fp.producto_id GROUP BY p.nombre
UNION ALL
SELECT 'producto_destino' AS visual, g AS grupo, 'unidades_producidas' AS medida, (sum(cantidad_producida))::DOUBLE AS valor FROM pd GROUP BY g
UNION ALL
SELECT 'producto_destino' AS visual, g AS grupo, 'costo_materia_prima' AS medida, (sum(costo_materia_prima))::DOUBLE AS valor FROM pd GROUP BY g
UNION ALL
SELECT 'producto_destino' AS visual, g AS grupo, 'costo_produccion' AS medida, (sum(costo_total))::DOUBLE AS valor FROM pd GROUP BY g
UNION ALL
SELECT 'producto_destino' AS visual, g AS grupo, 'costo_unitario_real' AS medida, ((CASE WHEN (sum(costo_total)) IS NULL THEN NULL WHEN (sum(cantidad_producida)) IS NULL OR (sum(cantidad_producida)) = 0 THEN 0.0 ELSE (sum(costo_total))::DOUBLE / (sum(cantidad_producida))::DOUBLE END))::DOUBLE AS valor FROM pd GROUP BY g
)
SELECT * FROM allrows WHERE valor IS NOT NULL
