-- Reference result of expense_period_fill, in DuckDB SQL over the raw tables.
WITH g AS (SELECT DISTINCT * FROM gasto)
SELECT id AS gasto_id, fecha, categoria_id, monto, coalesce(anio, year(fecha))::INTEGER AS anio,
       coalesce(mes, month(fecha))::INTEGER AS mes
FROM g
