-- Reference result of open_receivables, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta),
t AS (
    SELECT v.id AS venta_id, coalesce(sum(coalesce(d.subtotal, d.cantidad * d.precio_unitario)), 0) AS total
    FROM v LEFT JOIN d ON d.venta_id = v.id AND d.cantidad > 0 GROUP BY v.id)
SELECT v.id AS venta_id, v.cliente_id, v.fecha AS fecha_emision, (v.fecha + INTERVAL 30 DAY)::DATE AS fecha_vencimiento,
       t.total::DECIMAL(18,2) AS monto_total, t.total::DECIMAL(18,2) AS saldo_pendiente, 'pendiente' AS estado,
       1::INTEGER AS numero_cuota, 1::INTEGER AS total_cuotas
FROM v JOIN t ON t.venta_id = v.id
WHERE v.tipo_venta_id = 2 AND t.total > 0
