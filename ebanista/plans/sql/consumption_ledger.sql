-- Reference result of consumption_ledger, in DuckDB SQL over the raw tables.
WITH b AS (SELECT DISTINCT * FROM produccion),
u AS (SELECT b.id AS produccion_id, r.id AS receta_id,
             coalesce(CAST(b.created_at AT TIME ZONE 'UTC' AS DATE), b.fecha_produccion) AS fecha, r.material_id,
             round(b.cantidad_producida * r.cantidad, 2)::DECIMAL(18,2) AS cantidad, r.costo_unitario AS precio_unitario
      FROM b JOIN receta_producto r ON r.producto_id = b.producto_id
      WHERE r.material_id IN (SELECT id FROM material))
SELECT produccion_id, receta_id, fecha, material_id, 'salida' AS tipo_movimiento, cantidad, precio_unitario,
       round(cantidad * precio_unitario, 2)::DECIMAL(18,2) AS total_valor, 'consumo_material' AS referencia_tabla
FROM u WHERE cantidad > 0
