-- Reference result of mojibake_repair, in DuckDB SQL over the raw tables.
SELECT DISTINCT 'producto' AS tabla, 'nombre' AS columna, nombre AS original, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) AS reparado FROM producto WHERE nombre IS NOT NULL AND replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) <> nombre
UNION ALL
SELECT DISTINCT 'material' AS tabla, 'nombre' AS columna, nombre AS original, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) AS reparado FROM material WHERE nombre IS NOT NULL AND replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) <> nombre
UNION ALL
SELECT DISTINCT 'proveedor' AS tabla, 'nombre' AS columna, nombre AS original, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) AS reparado FROM proveedor WHERE nombre IS NOT NULL AND replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) <> nombre
UNION ALL
SELECT DISTINCT 'cliente' AS tabla, 'nombre' AS columna, nombre AS original, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) AS reparado FROM cliente WHERE nombre IS NOT NULL AND replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(nombre, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) <> nombre
UNION ALL
SELECT DISTINCT 'cliente' AS tabla, 'razon_social' AS columna, razon_social AS original, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(razon_social, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) AS reparado FROM cliente WHERE razon_social IS NOT NULL AND replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(razon_social, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) <> razon_social
UNION ALL
SELECT DISTINCT 'cliente' AS tabla, 'direccion' AS columna, direccion AS original, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(direccion, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) AS reparado FROM cliente WHERE direccion IS NOT NULL AND replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(direccion, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) <> direccion
UNION ALL
SELECT DISTINCT 'gasto' AS tabla, 'detalle' AS columna, detalle AS original, replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(detalle, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) AS reparado FROM gasto WHERE detalle IS NOT NULL AND replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(detalle, chr(195)||chr(161), chr(225)), chr(195)||chr(169), chr(233)), chr(195)||chr(173), chr(237)), chr(195)||chr(179), chr(243)), chr(195)||chr(186), chr(250)), chr(195)||chr(177), chr(241)), chr(195)||chr(129), chr(193)), chr(195)||chr(137), chr(201)), chr(195)||chr(141), chr(205)), chr(195)||chr(147), chr(211)), chr(195)||chr(154), chr(218)), chr(195)||chr(145), chr(209)) <> detalle
