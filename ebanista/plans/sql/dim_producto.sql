-- Reference result of dim_producto, in DuckDB SQL over the raw tables.
SELECT id AS producto_id, nombre, costo_estandar::DECIMAL(18,2) AS costo_estandar,
       precio_venta_retail::DECIMAL(18,2) AS precio_venta_retail, precio_venta_mayorista::DECIMAL(18,2) AS precio_venta_mayorista,
       round(precio_venta_retail - costo_estandar, 2)::DECIMAL(18,2) AS margen_retail,
       round(precio_venta_mayorista - costo_estandar, 2)::DECIMAL(18,2) AS margen_mayorista, activo
FROM producto
