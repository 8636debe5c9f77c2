"""Data quality of the staged sources and the marts.

Checks run on the current rows of each source (exact repeats once, newest
version of change-feed rows) with their source column names.  Every check
returns its failing rows; ``audit`` turns them into one report.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.operators.checks import (
    broken_rules, check_accepted, check_not_null, check_relationship, check_unique, quarantine,
)
from ebanista.plans.marts import Marts
from ebanista.plans.staging import Staged
from ebanista.sources.schemas import VERSIONED_TABLES

# Accepted values of the status and type columns.
ACCEPTED = {
    ("cliente", "estado"): ["activo", "inactivo", "moroso"],
    ("orden_produccion", "estado"): ["planificada", "en_proceso", "completada", "cancelada"],
    ("movimiento_material", "tipo_movimiento"): ["entrada", "salida", "ajuste"],
    ("categoria_gasto", "tipo"): ["fijo", "variable"],
}

# Columns that must hold one value per row, besides every table's id.
UNIQUE_COLUMNS = [
    ("producto", "nombre"), ("material", "nombre"), ("categoria_gasto", "nombre"),
    ("proveedor", "ruc"), ("cliente", "documento"), ("orden_produccion", "numero_orden"),
]

# Columns the source declares not null.
NOT_NULL = {
    "venta": ["fecha", "cliente_id", "tipo_venta_id", "total_venta"],
    "detalle_venta": ["venta_id", "producto_id", "cantidad", "precio_unitario"],
    "produccion": ["orden_produccion_id", "fecha_produccion", "producto_id", "cantidad_producida",
                   "costo_materia_prima", "mano_de_obra", "destino_id"],
    "orden_produccion": ["numero_orden", "fecha_inicio", "producto_id", "cantidad_ordenada",
                         "cantidad_producida", "estado"],
    "compra_material": ["fecha", "material_id", "cantidad", "precio_unitario"],
    "movimiento_material": ["fecha", "material_id", "tipo_movimiento", "cantidad"],
    "gasto": ["fecha", "categoria_id", "anio", "mes", "monto"],
    "cliente": ["tipo_cliente_id", "nombre", "limite_credito", "saldo_pendiente", "estado", "activo"],
    "producto": ["nombre", "costo_estandar", "precio_venta_retail", "precio_venta_mayorista", "activo"],
    "material": ["nombre", "unidad_medida_id", "stock_minimo", "stock_actual"],
    "proveedor": ["nombre"],
    "categoria_gasto": ["nombre", "tipo"],
}

# Foreign keys: (child table, column, parent table), each against the parent's id.
RELATIONS = [
    ("detalle_venta", "venta_id", "venta"),
    ("detalle_venta", "producto_id", "producto"),
    ("venta", "cliente_id", "cliente"),
    ("produccion", "orden_produccion_id", "orden_produccion"),
    ("produccion", "producto_id", "producto"),
    ("orden_produccion", "producto_id", "producto"),
    ("compra_material", "material_id", "material"),
    ("compra_material", "proveedor_id", "proveedor"),
    ("material", "proveedor_preferido_id", "proveedor"),
    ("movimiento_material", "material_id", "material"),
    ("gasto", "categoria_id", "categoria_gasto"),
]

# Parents with a few child rows each; a customer or a product can hold a third of all rows.
FEW_CHILDREN = ("venta", "orden_produccion")

TABLE_ORDER = [
    "cliente", "venta", "detalle_venta", "orden_produccion", "produccion", "compra_material",
    "movimiento_material", "gasto", "producto", "material", "proveedor", "categoria_gasto",
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def unique_checks(st: Staged) -> DataFrame:
    parts = [check_unique(st.current(t), t, "id") for t in TABLE_ORDER]
    parts += [check_unique(st.current(t), t, c) for t, c in UNIQUE_COLUMNS]
    return _union(parts)


def not_null_checks(st: Staged) -> DataFrame:
    return _union([
        check_not_null(st.current_where(t, reduce(or_, [F.col(c).isNull() for c in cols])), t, cols)
        for t, cols in NOT_NULL.items()
    ])


def relationship_checks(st: Staged) -> DataFrame:
    """Child rows without a parent.  Repeats are exact copies, or versions of which only the last counts."""
    return _union([
        check_relationship(st.current(child), child, "id", fk, st.raw[parent], "id")
        if child in VERSIONED_TABLES else
        check_relationship(st.raw[child], child, "id", fk, st.raw[parent], "id",
                           st.raw.size(child) if parent in FEW_CHILDREN else 0).dropDuplicates(["hijo_id"])
        for child, fk, parent in RELATIONS
    ])


def accepted_values_checks(st: Staged) -> DataFrame:
    return _union([
        check_accepted(st.current_where(t, ~F.col(c).isin(values)), t, c, values) for (t, c), values in ACCEPTED.items()
    ])


def _in(col: str, values: list[str]) -> Column:
    return F.col(col).isin(values)


def source_rules(table: str) -> list[tuple[str, Column]]:
    """Sign and enum rules of the source for one table (a null operand passes)."""
    c = F.col
    rules: dict[str, list[tuple[str, Column]]] = {
        "detalle_venta": [("cantidad_positiva", c("cantidad") > 0),
                          ("precio_no_negativo", c("precio_unitario") >= 0)],
        "compra_material": [("cantidad_positiva", c("cantidad") > 0),
                            ("precio_no_negativo", c("precio_unitario") >= 0)],
        "produccion": [("cantidad_positiva", c("cantidad_producida") > 0),
                       ("costo_no_negativo", c("costo_materia_prima") >= 0),
                       ("costo_no_negativo", c("mano_de_obra") >= 0)],
        "orden_produccion": [("cantidad_positiva", c("cantidad_ordenada") > 0),
                             ("estado_valido", _in("estado", ACCEPTED[("orden_produccion", "estado")]))],
        "producto": [("precio_no_negativo", c("costo_estandar") >= 0),
                     ("precio_no_negativo", c("precio_venta_retail") >= 0),
                     ("precio_no_negativo", c("precio_venta_mayorista") >= 0)],
        "gasto": [("monto_no_negativo", c("monto") >= 0)],
        "venta": [("monto_no_negativo", c("total_venta") >= 0)],
        "cliente": [("estado_valido", _in("estado", ACCEPTED[("cliente", "estado")]))],
        "movimiento_material": [("tipo_valido", _in("tipo_movimiento",
                                                    ACCEPTED[("movimiento_material", "tipo_movimiento")]))],
        "categoria_gasto": [("tipo_valido", _in("tipo", ACCEPTED[("categoria_gasto", "tipo")]))],
    }
    return rules.get(table, [])


def split_by_rules(st: Staged, table: str) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) current rows of one table; rejected rows carry ``reglas``."""
    return quarantine(st.current(table), source_rules(table))


def rejected_rows(st: Staged, table: str) -> DataFrame:
    """The rejected current rows of one table, found before repeats are removed."""
    broken = broken_rules(source_rules(table))
    return st.current_where(table, F.size(broken) > 0).withColumn("reglas", broken)


def ruled_tables() -> list[str]:
    """Tables that the source has rules for."""
    return [t for t in TABLE_ORDER if source_rules(t)]


def quarantine_report(rejected: dict[str, DataFrame]) -> DataFrame:
    """Table, id and broken rules of the rejected rows of each table."""
    return _union([rows.select(F.lit(t).alias("tabla"), F.col("id").cast("long"), "reglas") for t, rows in rejected.items()])


def rule_quarantine(st: Staged) -> DataFrame:
    return quarantine_report({t: rejected_rows(st, t) for t in ruled_tables()})


def check_failure_counts(st: Staged) -> DataFrame:
    """Number of failing rows of every check."""
    checks = {
        "unique_checks": unique_checks(st),
        "not_null_checks": not_null_checks(st),
        "relationship_checks": relationship_checks(st),
        "accepted_values_checks": accepted_values_checks(st),
        "rule_quarantine": rule_quarantine(st),
    }
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("valor")).select(
            F.lit("fallos").alias("tipo"), F.lit(name).alias("nombre"), "valor")
        for name, df in checks.items()
    ])


def source_mart_reconciliation(st: Staged, m: Marts) -> DataFrame:
    d = T.DecimalType(22, 2)
    ventas = st.venta.agg(F.sum("total_venta").cast(d).alias("fuente"))
    ventas_m = m.fact_ventas.agg(F.sum("subtotal").cast(d).alias("mart"))
    gastos = st.gasto.agg(F.sum("monto").cast(d).alias("fuente"))
    gastos_m = m.fact_gastos.agg(F.sum("monto").cast(d).alias("mart"))

    def row(name: str, a: DataFrame, b: DataFrame) -> DataFrame:
        return a.select(F.lit(name).alias("control"), "fuente",
                        b.select("mart").scalar().alias("mart")).withColumn(
            "diferencia", (F.col("fuente") - F.col("mart")).cast(d))

    return row("ventas", ventas, ventas_m).unionByName(row("gastos", gastos, gastos_m))


def mart_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([
        df.agg(F.count(F.lit(1)).cast("long").alias("valor")).select(
            F.lit("filas").alias("tipo"), F.lit(name).alias("nombre"), "valor")
        for name, df in tables.items()
    ])


def audit(st: Staged, marts: dict[str, DataFrame]) -> DataFrame:
    """Row count of every mart and failure count of every check, in one report."""
    return mart_row_counts(marts).unionByName(check_failure_counts(st))
