-- Reference result of dim_usuario, in DuckDB SQL over the raw tables.
SELECT id AS usuario_id,
       trim(replace(replace(replace(replace(replace(replace(replace(nombre, 'Ã¡', 'á'), 'Ã©', 'é'), 'Ã­', 'í'), 'Ã³', 'ó'), 'Ãº', 'ú'), 'Ã±', 'ñ'), 'Ã‘', 'Ñ')) AS nombre,
       trim(email) AS email, rol, activo FROM usuario
