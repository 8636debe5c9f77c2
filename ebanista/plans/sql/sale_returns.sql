-- Reference result of sale_returns, in DuckDB SQL over the raw tables.
WITH r AS (SELECT DISTINCT * FROM devolucion_venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
b AS (SELECT DISTINCT * FROM produccion),
t AS (SELECT p.id AS producto_id, count(*) AS n, sum(r.cantidad) AS u, sum(r.monto_reembolsado) AS m
      FROM r LEFT JOIN d ON d.id = r.detalle_venta_id LEFT JOIN producto p ON p.id = d.producto_id
      WHERE r.cantidad > 0 GROUP BY p.id),
made AS (SELECT producto_id, sum(cantidad_producida) AS s FROM b GROUP BY producto_id),
sold AS (SELECT producto_id, sum(cantidad) AS s FROM d WHERE cantidad > 0 AND venta_id IN (SELECT id FROM venta) GROUP BY producto_id)
SELECT p.id AS producto_id, coalesce(t.n, 0)::BIGINT AS devoluciones, coalesce(t.u, 0)::BIGINT AS unidades,
       coalesce(t.m, 0)::DECIMAL(18,2) AS reembolsado,
       (coalesce(made.s, 0) - coalesce(sold.s, 0) + coalesce(t.u, 0))::BIGINT AS disponible
FROM producto p LEFT JOIN t ON t.producto_id = p.id LEFT JOIN made ON made.producto_id = p.id LEFT JOIN sold ON sold.producto_id = p.id
UNION ALL
SELECT NULL, n::BIGINT, u::BIGINT, m::DECIMAL(18,2), NULL FROM t WHERE producto_id IS NULL
