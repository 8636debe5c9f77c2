-- Reference result of fact_produccion, in DuckDB SQL over the raw tables.
WITH b AS (SELECT DISTINCT * FROM produccion),
o AS (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
fp AS (
    SELECT b.id AS produccion_id, b.fecha_produccion AS fecha, year(b.fecha_produccion) AS anio,
           month(b.fecha_produccion) AS mes, b.producto_id, b.destino_id, o.responsable_id AS usuario_id,
           b.orden_produccion_id AS orden_id_oltp, o.numero_orden, b.cantidad_producida::BIGINT AS cantidad_producida,
           b.costo_materia_prima::DECIMAL(18,2) AS costo_materia_prima, b.mano_de_obra::DECIMAL(18,2) AS mano_de_obra,
           coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra)::DECIMAL(18,2) AS costo_total, coalesce(b.costo_unitario, CASE WHEN b.cantidad_producida = 0 THEN 0 ELSE ((sign((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * sign(b.cantidad_producida) * ((2 * abs((coalesce(b.costo_total, b.costo_materia_prima + b.mano_de_obra) * 100)::BIGINT) * 100 + abs(b.cantidad_producida)) // (2 * abs(b.cantidad_producida)))))::DECIMAL(38,0) / 10000 END)::DECIMAL(18,4) AS costo_unitario
    FROM b LEFT JOIN o ON o.id = b.orden_produccion_id)
SELECT produccion_id, (year(fecha) * 10000 + month(fecha) * 100 + day(fecha))::INTEGER AS tiempo_key, producto_id, destino_id, usuario_id, orden_id_oltp,
       numero_orden, cantidad_producida, costo_materia_prima, mano_de_obra, costo_total, costo_unitario
FROM fp
