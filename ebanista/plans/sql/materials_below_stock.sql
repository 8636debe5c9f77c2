-- Reference result of materials_below_stock, in DuckDB SQL over the raw tables.
WITH m AS (SELECT DISTINCT * FROM movimiento_material),
cm AS (SELECT DISTINCT * FROM compra_material),
fi AS (
    SELECT m.id AS movimiento_id, m.fecha, year(m.fecha) AS anio, month(m.fecha) AS mes, m.material_id,
           CASE WHEN m.referencia_tabla = 'compra_material' THEN cm.proveedor_id END AS proveedor_id,
           m.tipo_movimiento, m.cantidad::DECIMAL(18,2) AS cantidad, m.precio_unitario::DECIMAL(18,2) AS precio_unitario,
           m.total_valor::DECIMAL(18,2) AS total_valor, m.referencia_id, m.referencia_tabla, m.notas
    FROM m LEFT JOIN cm ON m.referencia_tabla = 'compra_material' AND cm.id = m.referencia_id),
dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL)
, months AS (SELECT DISTINCT anio, mes FROM dt),
net AS (SELECT anio, mes, material_id, sum(CASE WHEN tipo_movimiento = 'entrada' THEN cantidad ELSE -cantidad END) AS n
        FROM fi GROUP BY anio, mes, material_id)
SELECT months.anio::INTEGER AS anio, months.mes::INTEGER AS mes,
       count(*) FILTER (WHERE coalesce(net.n, 0) < x.stock_minimo)::BIGINT AS materiales_bajo_stock
FROM months CROSS JOIN material x
LEFT JOIN net ON net.anio = months.anio AND net.mes = months.mes AND net.material_id = x.id
GROUP BY months.anio, months.mes
