-- Reference result of sales_document_split, in DuckDB SQL over the raw tables.
WITH v AS (SELECT DISTINCT * FROM venta),
d AS (SELECT DISTINCT * FROM detalle_venta)
SELECT d.id AS detalle_venta_id, d.venta_id, v.fecha, v.cliente_id, d.producto_id, d.cantidad, d.precio_unitario
FROM d JOIN v ON v.id = d.venta_id
