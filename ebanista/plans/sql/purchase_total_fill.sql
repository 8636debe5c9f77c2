-- Reference result of purchase_total_fill, in DuckDB SQL over the raw tables.
WITH cm AS (SELECT DISTINCT * FROM compra_material)
SELECT id AS compra_id, material_id, proveedor_id, cantidad, precio_unitario,
       coalesce(total_compra, round(cantidad * precio_unitario, 2))::DECIMAL(12,2) AS total_compra
FROM cm
