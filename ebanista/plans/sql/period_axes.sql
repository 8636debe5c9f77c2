-- Reference result of period_axes, in DuckDB SQL over the raw tables.
WITH dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL)
SELECT DISTINCT 'mes' AS eje, mes::INTEGER AS numero, monthname(fecha) AS nombre FROM dt
UNION ALL
SELECT 'dia' AS eje, i::INTEGER AS numero, NULL::VARCHAR AS nombre FROM range(1, 32) r(i)
