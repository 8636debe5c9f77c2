"""Declared schemas of the raw operational tables.

Each raw table is read with exactly these names and types.  A file that lacks
a declared column or stores it under another type is rejected rather than
cast, so a broken sync fails loudly instead of producing silent nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampType()


def dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "producto": _schema(
        ("id", LONG), ("nombre", STR), ("costo_estandar", dec(10, 2)),
        ("precio_venta_retail", dec(10, 2)), ("precio_venta_mayorista", dec(10, 2)),
        ("activo", BOOL), ("created_at", TS),
    ),
    "material": _schema(
        ("id", LONG), ("nombre", STR), ("unidad_medida_id", LONG),
        ("stock_minimo", dec(10, 2)), ("stock_actual", dec(10, 2)),
        ("proveedor_preferido_id", LONG), ("activo", BOOL), ("created_at", TS),
    ),
    "proveedor": _schema(
        ("id", LONG), ("ruc", STR), ("nombre", STR), ("contacto", STR),
        ("telefono", STR), ("email", STR), ("direccion", STR), ("activo", BOOL),
        ("created_at", TS),
    ),
    "categoria_gasto": _schema(("id", LONG), ("nombre", STR), ("tipo", STR)),
    "cliente": _schema(
        ("id", LONG), ("tipo_cliente_id", LONG), ("documento", STR), ("nombre", STR),
        ("razon_social", STR), ("direccion", STR), ("telefono", STR), ("email", STR),
        ("limite_credito", dec(12, 2)), ("saldo_pendiente", dec(12, 2)),
        ("estado", STR), ("activo", BOOL), ("created_at", TS), ("updated_at", TS),
    ),
    "venta": _schema(
        ("id", LONG), ("fecha", DATE), ("cliente_id", LONG), ("tipo_venta_id", LONG),
        ("total_venta", dec(12, 2)), ("usuario_id", LONG), ("observaciones", STR),
        ("created_at", TS),
    ),
    "detalle_venta": _schema(
        ("id", LONG), ("venta_id", LONG), ("producto_id", LONG), ("cantidad", INT),
        ("precio_unitario", dec(10, 2)), ("subtotal", dec(12, 2)), ("created_at", TS),
    ),
    "orden_produccion": _schema(
        ("id", LONG), ("numero_orden", STR), ("fecha_inicio", DATE),
        ("fecha_fin_estimada", DATE), ("fecha_fin_real", DATE), ("producto_id", LONG),
        ("cantidad_ordenada", INT), ("cantidad_producida", INT), ("estado", STR),
        ("responsable_id", LONG), ("costo_mp_estimado", dec(12, 2)),
        ("costo_mo_estimado", dec(12, 2)), ("notas", STR), ("created_at", TS),
        ("updated_at", TS),
    ),
    "produccion": _schema(
        ("id", LONG), ("orden_produccion_id", LONG), ("fecha_produccion", DATE),
        ("producto_id", LONG), ("cantidad_producida", INT),
        ("costo_materia_prima", dec(12, 2)), ("mano_de_obra", dec(12, 2)),
        ("costo_total", dec(12, 2)), ("costo_unitario", dec(10, 4)),
        ("destino_id", LONG), ("notas", STR), ("created_at", TS),
    ),
    "compra_material": _schema(
        ("id", LONG), ("fecha", DATE), ("proveedor_id", LONG), ("material_id", LONG),
        ("cantidad", dec(10, 2)), ("precio_unitario", dec(10, 2)),
        ("total_compra", dec(12, 2)), ("factura_numero", STR), ("notas", STR),
        ("usuario_id", LONG), ("created_at", TS),
    ),
    "movimiento_material": _schema(
        ("id", LONG), ("fecha", DATE), ("material_id", LONG), ("tipo_movimiento", STR),
        ("cantidad", dec(10, 2)), ("precio_unitario", dec(10, 2)),
        ("total_valor", dec(12, 2)), ("referencia_id", LONG), ("referencia_tabla", STR),
        ("notas", STR), ("created_at", TS),
    ),
    "gasto": _schema(
        ("id", LONG), ("fecha", DATE), ("categoria_id", LONG), ("anio", INT),
        ("mes", INT), ("monto", dec(12, 2)), ("detalle", STR), ("comprobante", STR),
        ("usuario_id", LONG), ("created_at", TS),
    ),
    "usuario": _schema(
        ("id", LONG), ("nombre", STR), ("email", STR), ("rol", STR), ("activo", BOOL), ("created_at", TS),
    ),
    "pago_cliente": _schema(
        ("id", LONG), ("cliente_id", LONG), ("fecha", DATE), ("monto", dec(12, 2)), ("metodo_pago", STR),
        ("referencia", STR), ("usuario_id", LONG), ("created_at", TS),
    ),
    "devolucion_venta": _schema(
        ("id", LONG), ("venta_id", LONG), ("detalle_venta_id", LONG), ("fecha", DATE), ("cantidad", INT),
        ("motivo", STR), ("monto_reembolsado", dec(12, 2)), ("usuario_id", LONG), ("created_at", TS),
    ),
    "receta_producto": _schema(
        ("id", LONG), ("producto_id", LONG), ("material_id", LONG), ("cantidad", dec(10, 4)),
        ("costo_unitario", dec(10, 2)),
    ),
}

# Master tables hold a bounded catalogue (products, materials, suppliers,
# expense categories); the other eight grow with the business.
MASTER_TABLES = ("producto", "material", "proveedor", "categoria_gasto")
GROWING_TABLES = (
    "cliente", "venta", "detalle_venta", "orden_produccion", "produccion",
    "compra_material", "movimiento_material", "gasto",
)
# The tables that the warehouse is built from.
SOURCE_TABLES = GROWING_TABLES + MASTER_TABLES

# Tables that land as a change feed: every change of a row arrives as another
# row with the same id and a later updated_at.
VERSIONED_TABLES = ("cliente", "orden_produccion")
