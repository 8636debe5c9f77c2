-- Reference result of material_movements_from_purchases, in DuckDB SQL over the raw tables.
WITH cm AS (SELECT DISTINCT * FROM compra_material)
SELECT id * 2 AS movimiento_id, fecha, material_id, 'entrada' AS tipo_movimiento, cantidad, precio_unitario,
       coalesce(total_compra, round(cantidad * precio_unitario, 2))::DECIMAL(12,2) AS total_valor,
       'compra_material' AS referencia_tabla, id AS referencia_id
FROM cm
