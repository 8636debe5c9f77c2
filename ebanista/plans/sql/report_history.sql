-- Reference result of report_history, in DuckDB SQL over the raw tables.
WITH d AS (SELECT DISTINCT * FROM detalle_venta),
v AS (SELECT DISTINCT * FROM venta),
b AS (SELECT DISTINCT * FROM produccion),
c AS (SELECT * FROM cliente QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1),
s AS (
    SELECT year(v.fecha) AS anio, month(v.fecha) AS mes, strftime(v.fecha, '%Y-%m-%d') AS dia, p.nombre AS producto,
           CASE v.tipo_venta_id WHEN 1 THEN 'Contado' WHEN 2 THEN 'Crédito' END AS tipo,
           coalesce(c.nombre, '') || '|' || coalesce(CASE c.tipo_cliente_id WHEN 1 THEN 'Retail' WHEN 2 THEN 'Mayorista' END, '') AS cliente,
           coalesce(d.subtotal, d.cantidad * d.precio_unitario) AS importe, d.cantidad,
           round(coalesce(d.subtotal, d.cantidad * d.precio_unitario) - p.costo_estandar * d.cantidad, 2) AS margen
    FROM d JOIN v ON v.id = d.venta_id JOIN producto p ON p.id = d.producto_id LEFT JOIN c ON c.id = v.cliente_id),
sales AS (
    SELECT anio, mes, 'tarjetas' AS visual, NULL AS grupo, sum(importe) AS v, sum(cantidad) AS u, sum(margen) AS m FROM s GROUP BY ALL
    UNION ALL SELECT anio, mes, 'ventas_por_producto', producto, sum(importe), NULL, NULL FROM s GROUP BY ALL
    UNION ALL SELECT anio, mes, 'ventas_por_tipo_venta', tipo, sum(importe), NULL, NULL FROM s GROUP BY ALL
    UNION ALL SELECT anio, mes, 'ventas_por_dia', dia, sum(importe), NULL, NULL FROM s GROUP BY ALL
    UNION ALL SELECT anio, mes, 'clientes', cliente, sum(importe), sum(cantidad), sum(margen) FROM s GROUP BY ALL),
g AS (
    SELECT year(x.fecha) AS anio, month(x.fecha) AS mes, k.tipo, x.monto
    FROM (SELECT DISTINCT * FROM gasto) x LEFT JOIN categoria_gasto k ON k.id = x.categoria_id),
spent AS (
    SELECT anio, mes, sum(monto) AS todo, sum(monto) FILTER (tipo = 'fijo') AS fijos, sum(monto) FILTER (tipo = 'variable') AS variables
    FROM g GROUP BY ALL),
f AS (
    SELECT year(m.fecha) AS anio, month(m.fecha) AS mes, m.material_id, m.tipo_movimiento AS tipo, x.nombre,
           coalesce(x.nombre, '') || '|' || coalesce(CASE x.unidad_medida_id WHEN 1 THEN 'pl' WHEN 2 THEN 'cj' WHEN 3 THEN 'rl'
               WHEN 4 THEN 'und' WHEN 5 THEN 'pr' WHEN 6 THEN 'mt' WHEN 7 THEN 'lt' WHEN 8 THEN 'kg' END, '') AS ficha,
           CASE WHEN tipo = 'entrada' THEN cantidad END AS entra, CASE WHEN tipo = 'salida' THEN cantidad END AS sale,
           CASE WHEN tipo = 'entrada' THEN total_valor END AS compra,
           CASE WHEN tipo = 'entrada' THEN cantidad ELSE -cantidad END AS neto
    FROM (SELECT DISTINCT * FROM movimiento_material) m LEFT JOIN material x ON x.id = m.material_id),
flows AS (SELECT anio, mes, sum(entra) AS e, sum(sale) AS s, sum(compra) AS c FROM f GROUP BY ALL),
months AS (
    SELECT DISTINCT year(fecha) AS anio, month(fecha) AS mes FROM (
        SELECT fecha FROM venta UNION ALL SELECT fecha_produccion FROM produccion
        UNION ALL SELECT fecha FROM movimiento_material UNION ALL SELECT fecha FROM gasto) WHERE fecha IS NOT NULL),
net AS (SELECT anio, mes, material_id, sum(neto) AS n FROM f GROUP BY ALL),
figures AS (
    SELECT 'executive_summary' AS pagina, anio, mes, visual, grupo, 'total_ventas' AS medida, v::DOUBLE AS valor FROM sales
    UNION ALL SELECT 'executive_summary', anio, mes, visual, grupo, 'total_unidades', u FROM sales
    UNION ALL SELECT 'executive_summary', anio, mes, visual, grupo, 'margen_bruto', m FROM sales WHERE visual = 'tarjetas'
    UNION ALL SELECT 'executive_summary', anio, mes, visual, grupo, 'pct_margen', CASE WHEN m IS NULL THEN NULL WHEN v = 0 THEN 0 ELSE m::DOUBLE / v::DOUBLE END FROM sales
    UNION ALL SELECT 'executive_summary', year(fecha_produccion), month(fecha_produccion), 'tarjetas', NULL, 'costo_produccion',
                     sum(coalesce(costo_total, costo_materia_prima + mano_de_obra)) FROM b GROUP BY ALL
    UNION ALL SELECT 'executive_summary', anio, mes, 'tarjetas', NULL, 'total_gastos', todo FROM spent
    UNION ALL SELECT 'expense_report', anio, mes, 'tarjetas', NULL, 'total_gastos', todo FROM spent
    UNION ALL SELECT 'expense_report', anio, mes, 'tarjetas', NULL, 'gastos_fijos', fijos FROM spent
    UNION ALL SELECT 'expense_report', anio, mes, 'tarjetas', NULL, 'gastos_variables', variables FROM spent
    UNION ALL SELECT 'expense_report', anio, mes, 'tarjetas', NULL, 'gastos_pct_ventas', CASE WHEN coalesce(t.v, 0) = 0 THEN 0 ELSE todo::DOUBLE / t.v::DOUBLE END
              FROM spent LEFT JOIN (SELECT anio, mes, v FROM sales WHERE visual = 'tarjetas') t USING (anio, mes)
    UNION ALL SELECT 'expense_report', anio, mes, 'gastos_por_tipo', tipo, 'total_gastos', sum(monto) FROM g GROUP BY ALL
    UNION ALL SELECT 'inventory_report', anio, mes, 'tarjetas', NULL, 'entradas', e FROM flows
    UNION ALL SELECT 'inventory_report', anio, mes, 'tarjetas', NULL, 'salidas', s FROM flows
    UNION ALL SELECT 'inventory_report', anio, mes, 'tarjetas', NULL, 'compras', c FROM flows
    UNION ALL SELECT 'inventory_report', anio, mes, 'tarjetas', NULL, 'ratio', CASE WHEN e IS NULL THEN NULL WHEN coalesce(s, 0) = 0 THEN 0 ELSE e::DOUBLE / s::DOUBLE END FROM flows
    UNION ALL SELECT 'inventory_report', anio, mes, 'tarjetas', NULL, 'dias_inventario', CASE WHEN e IS NULL AND s IS NULL THEN NULL WHEN coalesce(s, 0) = 0 THEN 0
                     ELSE (coalesce(e, 0) - s)::DOUBLE / (s::DOUBLE / 30) END FROM flows
    UNION ALL SELECT 'inventory_report', t.anio, t.mes, 'tarjetas', NULL, 'materiales_bajo_stock', count(*) FILTER (coalesce(n, 0) < x.stock_minimo)
              FROM months t CROSS JOIN material x LEFT JOIN net ON net.anio = t.anio AND net.mes = t.mes AND net.material_id = x.id GROUP BY ALL
    UNION ALL SELECT 'inventory_report', anio, mes, 'entradas_por_material', nombre, 'entradas', sum(entra) FROM f GROUP BY ALL
    UNION ALL SELECT 'inventory_report', t.anio, t.mes, 'compras_por_tipo', t.tipo, 'compras', c FROM (SELECT DISTINCT anio, mes, tipo FROM f) t JOIN flows USING (anio, mes)
    UNION ALL SELECT 'inventory_report', anio, mes, 'materiales', ficha, 'entradas', sum(entra) FROM f GROUP BY ALL
    UNION ALL SELECT 'inventory_report', anio, mes, 'materiales', ficha, 'salidas', sum(sale) FROM f GROUP BY ALL
    UNION ALL SELECT 'inventory_report', anio, mes, 'materiales', ficha, 'compras', sum(compra) FROM f GROUP BY ALL
    UNION ALL SELECT 'inventory_report', t.anio, t.mes, 'por_mes', flows.mes::VARCHAR, 'entradas', e FROM months t JOIN flows ON flows.anio = t.anio
    UNION ALL SELECT 'inventory_report', t.anio, t.mes, 'por_mes', flows.mes::VARCHAR, 'salidas', s FROM months t JOIN flows ON flows.anio = t.anio)
SELECT pagina, anio::INTEGER AS anio, mes::INTEGER AS mes, visual, grupo, medida, valor FROM figures WHERE valor IS NOT NULL
