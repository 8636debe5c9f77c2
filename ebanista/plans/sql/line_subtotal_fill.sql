-- Reference result of line_subtotal_fill, in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT * FROM detalle_venta)
SELECT id AS detalle_venta_id, venta_id, producto_id, cantidad, precio_unitario,
       coalesce(d.subtotal, d.cantidad * d.precio_unitario)::DECIMAL(12,2) AS subtotal
FROM d
