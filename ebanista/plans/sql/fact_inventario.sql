-- Reference result of fact_inventario, in DuckDB SQL over the raw tables.
WITH m AS (SELECT DISTINCT * FROM movimiento_material),
cm AS (SELECT DISTINCT * FROM compra_material),
fi AS (
    SELECT m.id AS movimiento_id, m.fecha, year(m.fecha) AS anio, month(m.fecha) AS mes, m.material_id,
           CASE WHEN m.referencia_tabla = 'compra_material' THEN cm.proveedor_id END AS proveedor_id,
           m.tipo_movimiento, m.cantidad::DECIMAL(18,2) AS cantidad, m.precio_unitario::DECIMAL(18,2) AS precio_unitario,
           m.total_valor::DECIMAL(18,2) AS total_valor, m.referencia_id, m.referencia_tabla, m.notas
    FROM m LEFT JOIN cm ON m.referencia_tabla = 'compra_material' AND cm.id = m.referencia_id)
SELECT movimiento_id, (year(fecha) * 10000 + month(fecha) * 100 + day(fecha))::INTEGER AS tiempo_key, material_id, proveedor_id, tipo_movimiento, cantidad,
       precio_unitario, total_valor, referencia_id, referencia_tabla, notas
FROM fi
