-- Reference result of purchase_key_resolution, in DuckDB SQL over the raw tables.
WITH cm AS (SELECT DISTINCT * FROM compra_material)
, batch AS (SELECT cm.id AS compra_id, pv.ruc, x.nombre AS mat FROM cm
               LEFT JOIN proveedor pv ON pv.id = cm.proveedor_id LEFT JOIN material x ON x.id = cm.material_id),
r AS (SELECT batch.compra_id, (SELECT min(id) FROM proveedor WHERE ruc = batch.ruc) AS proveedor_id,
             (SELECT min(id) FROM material WHERE nombre = batch.mat) AS material_id FROM batch)
SELECT compra_id, proveedor_id, material_id,
       CASE WHEN proveedor_id IS NULL THEN 'proveedor' WHEN material_id IS NULL THEN 'material' END AS motivo
FROM r
