-- Reference result of dim_tiempo, in DuckDB SQL over the raw tables.
WITH dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL)
SELECT (year(fecha) * 10000 + month(fecha) * 100 + day(fecha))::INTEGER AS fecha_key, fecha, day(fecha)::INTEGER AS dia, month(fecha)::INTEGER AS mes,
       monthname(fecha) AS mes_nombre, quarter(fecha)::INTEGER AS trimestre, year(fecha)::INTEGER AS anio,
       dayofweek(fecha)::INTEGER AS dia_semana_num, dayname(fecha) AS dia_semana_nombre,
       weekofyear(fecha)::INTEGER AS semana_anio
FROM dt
