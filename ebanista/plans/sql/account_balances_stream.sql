-- Reference result of account_balances_stream, in DuckDB SQL over the raw tables.
WITH RECURSIVE v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
t AS (SELECT v.id AS venta_id, coalesce(sum(coalesce(d.subtotal, d.cantidad * d.precio_unitario)), 0) AS total
      FROM v LEFT JOIN d ON d.venta_id = v.id AND d.cantidad > 0 GROUP BY v.id),
acc AS (SELECT v.id AS venta_id, v.cliente_id, v.fecha AS fecha_emision, (v.fecha + INTERVAL 30 DAY)::DATE AS fecha_vencimiento,
               t.total AS monto_total, (t.total * 100)::BIGINT AS cents
        FROM v JOIN t ON t.venta_id = v.id WHERE v.tipo_venta_id = 2 AND t.total > 0),
pay AS (SELECT *, (monto * 100)::BIGINT AS c, row_number() OVER (PARTITION BY cliente_id ORDER BY fecha, id) AS k
        FROM (SELECT DISTINCT id, cliente_id, fecha, monto FROM pago_cliente WHERE monto > 0)),
ac AS (SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY fecha_emision, venta_id) AS j FROM acc),
rec AS (
    SELECT p.cliente_id, p.k, 1::BIGINT AS j, a.cents AS r
    FROM pay p LEFT JOIN ac a ON a.cliente_id = p.cliente_id AND a.j = 1 WHERE p.k = 1
    UNION ALL
    SELECT rec.cliente_id, rec.k + 1,
           CASE WHEN rec.r IS NOT NULL AND p.c >= rec.r THEN rec.j + 1 ELSE rec.j END,
           CASE WHEN rec.r IS NULL THEN NULL WHEN p.c >= rec.r THEN a2.cents ELSE rec.r - p.c END
    FROM rec JOIN pay p ON p.cliente_id = rec.cliente_id AND p.k = rec.k
    LEFT JOIN ac a2 ON a2.cliente_id = rec.cliente_id AND a2.j = rec.j + 1
    WHERE EXISTS (SELECT 1 FROM pay p2 WHERE p2.cliente_id = rec.cliente_id AND p2.k = rec.k + 1)),
alloc AS (
    SELECT p.id AS pago_id, p.cliente_id, p.fecha, p.monto::DECIMAL(18,2) AS monto, CASE WHEN rec.r IS NOT NULL THEN a.venta_id END AS venta_id,
           (CASE WHEN rec.r IS NULL THEN 0 ELSE least(p.c, rec.r) END::DECIMAL(18,0) / 100)::DECIMAL(18,2) AS aplicado,
           CASE WHEN rec.r IS NOT NULL THEN (greatest(rec.r - p.c, 0)::DECIMAL(18,0) / 100)::DECIMAL(18,2) END AS saldo
    FROM pay p JOIN rec ON rec.cliente_id = p.cliente_id AND rec.k = p.k LEFT JOIN ac a ON a.cliente_id = p.cliente_id AND a.j = rec.j),
paid AS (SELECT venta_id, sum(monto) AS s FROM alloc WHERE venta_id IS NOT NULL GROUP BY venta_id),
bal AS (SELECT acc.*, coalesce(s, 0)::DECIMAL(18,2) AS pagado, greatest(monto_total - coalesce(s, 0), 0)::DECIMAL(18,2) AS saldo, s IS NOT NULL AS con_pago
        FROM acc LEFT JOIN paid USING (venta_id))
SELECT venta_id, monto_total::DECIMAL(18,2) AS monto_total, pagado, saldo,
       CASE WHEN con_pago AND saldo = 0 THEN 'pagado' WHEN con_pago THEN 'parcial' ELSE 'pendiente' END AS estado FROM bal
