-- Reference result of production_order_update, in DuckDB SQL over the raw tables.
WITH o AS (SELECT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
b AS (SELECT DISTINCT * FROM produccion)
, agg AS (SELECT orden_produccion_id AS id, sum(cantidad_producida) AS q, max(fecha_produccion) AS f FROM b GROUP BY 1)
SELECT o.id, CASE WHEN agg.id IS NOT NULL THEN 'completada' ELSE o.estado END AS estado,
       (CASE WHEN agg.id IS NOT NULL THEN agg.q ELSE o.cantidad_producida END)::BIGINT AS cantidad_producida,
       CASE WHEN agg.id IS NOT NULL THEN agg.f ELSE o.fecha_fin_real END AS fecha_fin_real,
       CASE WHEN agg.id IS NOT NULL THEN TIMESTAMPTZ '2026-06-01 00:00:00+00' ELSE o.updated_at END AS updated_at
FROM o LEFT JOIN agg ON agg.id = o.id
