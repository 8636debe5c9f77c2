-- Reference result of batch_cost_fill, in DuckDB SQL over the raw tables.
WITH b AS (SELECT DISTINCT * FROM produccion)
SELECT id AS produccion_id, orden_produccion_id AS orden_id, producto_id, cantidad_producida,
       costo_materia_prima, mano_de_obra, coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra)::DECIMAL(12,2) AS costo_total, coalesce(b.costo_unitario, CASE WHEN b.cantidad_producida = 0 THEN 0 ELSE ((sign((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * sign(b.cantidad_producida) * ((2 * abs((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * 100 + abs(b.cantidad_producida)) // (2 * abs(b.cantidad_producida)))))::DECIMAL(38,0) / 10000 END)::DECIMAL(18,4)::DECIMAL(10,4) AS costo_unitario
FROM b
