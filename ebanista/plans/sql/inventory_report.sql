-- Reference result of inventory_report, in DuckDB SQL over the raw tables.
WITH m AS (SELECT DISTINCT * FROM movimiento_material),
cm AS (SELECT DISTINCT * FROM compra_material),
fi AS (
    SELECT m.id AS movimiento_id, m.fecha, year(m.fecha) AS anio, month(m.fecha) AS mes, m.material_id,
           CASE WHEN m.referencia_tabla = 'compra_material' THEN cm.proveedor_id END AS proveedor_id,
           m.tipo_movimiento, m.cantidad::DECIMAL(18,2) AS cantidad, m.precio_unitario::DECIMAL(18,2) AS precio_unitario,
           m.total_valor::DECIMAL(18,2) AS total_valor, m.referencia_id, m.referencia_tabla, m.notas
    FROM m LEFT JOIN cm ON m.referencia_tabla = 'compra_material' AND cm.id = m.referencia_id),
dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL)
, mi AS (SELECT * FROM fi WHERE anio = 2025 AND mes = 12),
net AS (SELECT material_id, sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad ELSE -cantidad END) AS n FROM mi GROUP BY material_id),
allrows AS (
SELECT 'tarjetas' AS visual, NULL AS grupo, 'entradas' AS medida, (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END))::DOUBLE AS valor FROM mi 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'salidas' AS medida, (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END))::DOUBLE AS valor FROM mi 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'compras' AS medida, (sum(CASE WHEN tipo_movimiento = 'entrada' THEN total_valor END))::DOUBLE AS valor FROM mi 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'ratio' AS medida, ((CASE WHEN (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END)) IS NULL THEN NULL WHEN (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END)) IS NULL OR (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END)) = 0 THEN 0.0 ELSE (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END))::DOUBLE / (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END))::DOUBLE END))::DOUBLE AS valor FROM mi 
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'materiales_bajo_stock' AS medida, (count(*) FILTER (WHERE coalesce(net.n, 0) < x.stock_minimo))::DOUBLE AS valor FROM material x LEFT JOIN net ON net.material_id = x.id WHERE EXISTS (SELECT 1 FROM dt WHERE anio = 2025 AND mes = 12)
UNION ALL
SELECT 'tarjetas' AS visual, NULL AS grupo, 'dias_inventario' AS medida, ((CASE WHEN ((CASE WHEN (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END)) IS NULL AND (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END)) IS NULL THEN NULL ELSE coalesce(sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END), 0) - coalesce(sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END), 0) END)) IS NULL THEN NULL WHEN (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END) / 30) IS NULL OR (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END) / 30) = 0 THEN 0.0 ELSE ((CASE WHEN (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END)) IS NULL AND (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END)) IS NULL THEN NULL ELSE coalesce(sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END), 0) - coalesce(sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END), 0) END))::DOUBLE / (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END) / 30)::DOUBLE END))::DOUBLE AS valor FROM mi 
UNION ALL
SELECT 'entradas_por_material' AS visual, x.nombre AS grupo, 'entradas' AS medida, (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END))::DOUBLE AS valor FROM mi LEFT JOIN material x ON x.id = mi.material_id GROUP BY x.nombre
UNION ALL
SELECT 'compras_por_tipo' AS visual, t.tipo_movimiento AS grupo, 'compras' AS medida, ((SELECT sum(CASE WHEN tipo_movimiento = 'entrada' THEN total_valor END) FROM mi))::DOUBLE AS valor FROM (SELECT DISTINCT tipo_movimiento FROM mi) t 
UNION ALL
SELECT 'materiales' AS visual, coalesce(x.nombre, '') || '|' || coalesce(CASE x.unidad_medida_id WHEN 1 THEN 'pl' WHEN 2 THEN 'cj' WHEN 3 THEN 'rl' WHEN 4 THEN 'und' WHEN 5 THEN 'pr' WHEN 6 THEN 'mt' WHEN 7 THEN 'lt' WHEN 8 THEN 'kg' END, '') AS grupo, 'entradas' AS medida, (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END))::DOUBLE AS valor FROM mi LEFT JOIN material x ON x.id = mi.material_id GROUP BY 2
UNION ALL
SELECT 'materiales' AS visual, coalesce(x.nombre, '') || '|' || coalesce(CASE x.unidad_medida_id WHEN 1 THEN 'pl' WHEN 2 THEN 'cj' WHEN 3 THEN 'rl' WHEN 4 THEN 'und' WHEN 5 THEN 'pr' WHEN 6 THEN 'mt' WHEN 7 THEN 'lt' WHEN 8 THEN 'kg' END, '') AS grupo, 'salidas' AS medida, (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END))::DOUBLE AS valor FROM mi LEFT JOIN material x ON x.id = mi.material_id GROUP BY 2
UNION ALL
SELECT 'materiales' AS visual, coalesce(x.nombre, '') || '|' || coalesce(CASE x.unidad_medida_id WHEN 1 THEN 'pl' WHEN 2 THEN 'cj' WHEN 3 THEN 'rl' WHEN 4 THEN 'und' WHEN 5 THEN 'pr' WHEN 6 THEN 'mt' WHEN 7 THEN 'lt' WHEN 8 THEN 'kg' END, '') AS grupo, 'compras' AS medida, (sum(CASE WHEN tipo_movimiento = 'entrada' THEN total_valor END))::DOUBLE AS valor FROM mi LEFT JOIN material x ON x.id = mi.material_id GROUP BY 2
UNION ALL
SELECT 'por_mes' AS visual, mes::VARCHAR AS grupo, 'entradas' AS medida, (sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END))::DOUBLE AS valor FROM fi WHERE anio = 2025 GROUP BY mes
UNION ALL
SELECT 'por_mes' AS visual, mes::VARCHAR AS grupo, 'salidas' AS medida, (sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END))::DOUBLE AS valor FROM fi WHERE anio = 2025 GROUP BY mes
)
SELECT * FROM allrows a
WHERE EXISTS (SELECT 1 FROM allrows b WHERE b.visual = a.visual AND b.grupo IS NOT DISTINCT FROM a.grupo AND b.valor IS NOT NULL)
