-- Reference result of kardex, in DuckDB SQL over the raw tables.
WITH m AS (SELECT DISTINCT * FROM movimiento_material)
SELECT m.id AS movimiento_id, m.fecha, x.nombre AS material, m.tipo_movimiento, m.cantidad, x.unidad_medida_id,
       m.precio_unitario, m.total_valor, m.referencia_tabla, m.referencia_id
FROM m JOIN material x ON x.id = m.material_id
ORDER BY m.fecha DESC, m.id DESC LIMIT 20
