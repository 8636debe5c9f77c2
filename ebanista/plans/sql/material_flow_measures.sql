-- Reference result of material_flow_measures, in DuckDB SQL over the raw tables.
WITH m AS (SELECT DISTINCT * FROM movimiento_material),
cm AS (SELECT DISTINCT * FROM compra_material),
fi AS (
    SELECT m.id AS movimiento_id, m.fecha, year(m.fecha) AS anio, month(m.fecha) AS mes, m.material_id,
           CASE WHEN m.referencia_tabla = 'compra_material' THEN cm.proveedor_id END AS proveedor_id,
           m.tipo_movimiento, m.cantidad::DECIMAL(18,2) AS cantidad, m.precio_unitario::DECIMAL(18,2) AS precio_unitario,
           m.total_valor::DECIMAL(18,2) AS total_valor, m.referencia_id, m.referencia_tabla, m.notas
    FROM m LEFT JOIN cm ON m.referencia_tabla = 'compra_material' AND cm.id = m.referencia_id),
fl AS (SELECT anio, mes,
       sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad END) AS e,
       sum(CASE WHEN tipo_movimiento = 'salida' THEN cantidad END) AS s,
       sum(CASE WHEN tipo_movimiento = 'entrada' THEN total_valor END) AS compras
FROM fi GROUP BY anio, mes)
SELECT anio::INTEGER AS anio, mes::INTEGER AS mes, e::DECIMAL(18,2) AS entradas, s::DECIMAL(18,2) AS salidas,
       compras::DECIMAL(18,2) AS compras, (CASE WHEN (e) IS NULL THEN NULL WHEN (s) IS NULL OR (s) = 0 THEN 0.0 ELSE (e)::DOUBLE / (s)::DOUBLE END) AS ratio,
       (CASE WHEN ((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END)) IS NULL THEN NULL WHEN (s / 30) IS NULL OR (s / 30) = 0 THEN 0.0 ELSE ((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END))::DOUBLE / (s / 30)::DOUBLE END) AS dias_inventario,
       (CASE WHEN (s) IS NULL THEN NULL WHEN ((CASE WHEN (e) IS NULL AND ((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END)) IS NULL THEN NULL ELSE coalesce(e, 0) + coalesce((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END), 0) END) / 2) IS NULL OR ((CASE WHEN (e) IS NULL AND ((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END)) IS NULL THEN NULL ELSE coalesce(e, 0) + coalesce((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END), 0) END) / 2) = 0 THEN 0.0 ELSE (s)::DOUBLE / ((CASE WHEN (e) IS NULL AND ((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END)) IS NULL THEN NULL ELSE coalesce(e, 0) + coalesce((CASE WHEN (e) IS NULL AND (s) IS NULL THEN NULL ELSE coalesce(e, 0) - coalesce(s, 0) END), 0) END) / 2)::DOUBLE END) AS rotacion
FROM fl
