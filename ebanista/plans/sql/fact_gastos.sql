-- Reference result of fact_gastos, in DuckDB SQL over the raw tables.
WITH g AS (SELECT DISTINCT * FROM gasto),
fg AS (
    SELECT g.id AS gasto_id, g.fecha, year(g.fecha) AS anio, month(g.fecha) AS mes, g.categoria_id,
           g.usuario_id, g.monto::DECIMAL(18,2) AS monto, g.detalle, g.comprobante,
           coalesce(g.anio, year(g.fecha)) AS anio_f, coalesce(g.mes, month(g.fecha)) AS mes_f
    FROM g)
SELECT gasto_id, (year(fecha) * 10000 + month(fecha) * 100 + day(fecha))::INTEGER AS tiempo_key, categoria_id, usuario_id, anio_f::BIGINT AS anio,
       mes_f::BIGINT AS mes, monto, detalle, comprobante
FROM fg
