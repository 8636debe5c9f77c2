-- Reference result of dense_calendar, in DuckDB SQL over the raw tables.
WITH dt AS (
    SELECT DISTINCT fecha, year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto)
    WHERE fecha IS NOT NULL)
SELECT s::DATE AS fecha, year(s)::INTEGER AS anio, month(s)::INTEGER AS mes,
       quarter(s)::INTEGER AS trimestre_num, 'Qtr ' || quarter(s) AS trimestre, day(s)::INTEGER AS dia
FROM (SELECT min(anio) AS y0, max(anio) AS y1 FROM dt) b,
     generate_series(make_date(b.y0, 1, 1)::TIMESTAMP, make_date(b.y1, 12, 31)::TIMESTAMP, INTERVAL 1 DAY) g(s)
