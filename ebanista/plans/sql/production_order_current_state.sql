-- Reference result of production_order_current_state, in DuckDB SQL over the raw tables.
SELECT DISTINCT * FROM orden_produccion QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1
