-- Reference result of material_requirements, in DuckDB SQL over the raw tables.
WITH o AS (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
need AS (SELECT r.material_id, count(DISTINCT o.id) AS ordenes,
                round(sum((o.cantidad_ordenada - o.cantidad_producida) * r.cantidad), 2) AS necesario
         FROM o JOIN receta_producto r ON r.producto_id = o.producto_id
         WHERE o.estado IN ('planificada', 'en_proceso') AND o.cantidad_ordenada > o.cantidad_producida
         GROUP BY r.material_id),
mov AS (SELECT DISTINCT * FROM movimiento_material),
flow AS (SELECT material_id, sum(CASE tipo_movimiento WHEN 'entrada' THEN cantidad WHEN 'salida' THEN -cantidad ELSE 0 END) AS n
         FROM mov GROUP BY material_id),
s AS (SELECT m.id, m.stock_actual + coalesce(flow.n, 0) AS stock, m.proveedor_preferido_id FROM material m
      LEFT JOIN flow ON flow.material_id = m.id)
SELECT s.id AS material_id, coalesce(need.ordenes, 0)::BIGINT AS ordenes, coalesce(need.necesario, 0)::DECIMAL(18,2) AS necesario,
       s.stock::DECIMAL(18,2) AS stock, greatest(coalesce(need.necesario, 0) - s.stock, 0)::DECIMAL(18,2) AS faltante,
       s.proveedor_preferido_id AS proveedor_id
FROM s LEFT JOIN need ON need.material_id = s.id
