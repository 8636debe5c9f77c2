"""Measures at any grouping: the semantic layer behind the report pages.

``summarize(marts, measures, by, filters)`` evaluates named measures for a
grouping given as ``dimension.attribute`` names, under filters given the same
way.  A filter or grouping attribute reaches only the facts its dimension is
related to: a product filter narrows sales and production but leaves
expenses whole.  Each fact is filtered and aggregated on its own; the per-fact
aggregates are then joined on the grouping columns they share (null-safe),
so fact rows are never joined to fact rows.

Calendar attributes are computed from each fact's date key, so the calendar
dimension is never joined to a fact.

Part of a measure can be evaluated at another time than its group: a month or a
year before, or over all dates.  Earlier facts are moved forward by that much, so
each fact is still read once for all groups, and filters on dates follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebanista.functions.columns import blank_add, blank_sub, date_key, div, english_month, money
from ebanista.plans.marts import Marts, key_date, key_day, key_month, key_year
from ebanista.plans.measures import calendar_months

# Dimension key of each dimension in each fact that is related to it.
RELATED = {
    "fact_ventas": {"dim_tiempo": "tiempo_key", "dim_cliente": "cliente_id",
                    "dim_producto": "producto_id", "dim_tipo_venta": "tipo_venta_id",
                    "dim_usuario": "usuario_id"},
    "fact_produccion": {"dim_tiempo": "tiempo_key", "dim_producto": "producto_id",
                        "dim_destino_prod": "destino_id", "dim_usuario": "usuario_id"},
    "fact_inventario": {"dim_tiempo": "tiempo_key", "dim_material": "material_id",
                        "dim_proveedor": "proveedor_id"},
    "fact_gastos": {"dim_tiempo": "tiempo_key", "dim_categoria_gasto": "categoria_id",
                    "dim_usuario": "usuario_id"},
}

# Times at which a part of a measure is evaluated, with the months between it and its group.
MONTH_BEFORE, YEAR_BEFORE, ALWAYS = "month before", "year before", "always"
MONTHS = {MONTH_BEFORE: 1, YEAR_BEFORE: 12}

CALENDAR = {
    "anio": key_year, "mes": key_month, "dia": key_day, "fecha": key_date,
    "trimestre": lambda: F.quarter(key_date()).cast("int"),
    "mes_nombre": lambda: english_month(key_month()),
}


@dataclass
class Measure:
    """A named measure: base aggregates per fact, or fact and time, and a final expression."""
    name: str
    parts: dict[str | tuple[str, str], dict[str, Callable[[], Column]]]
    final: Callable[[], Column]
    ignores: set[str] = field(default_factory=set)


def _sum(c: str) -> Callable[[], Column]:
    return lambda: F.sum(c)


def _sum_if(col: str, test: str, value: str) -> Callable[[], Column]:
    return lambda: F.sum(F.when(F.col(test) == value, F.col(col)))


def _ref(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


MEASURES: dict[str, Measure] = {m.name: m for m in [
    Measure("total_ventas", {"fact_ventas": {"__ventas": _sum("subtotal")}}, _ref("__ventas")),
    Measure("total_unidades", {"fact_ventas": {"__unidades": _sum("cantidad")}}, _ref("__unidades")),
    Measure("margen_bruto", {"fact_ventas": {"__margen": _sum("margen_bruto")}}, _ref("__margen")),
    Measure("pct_margen", {"fact_ventas": {"__margen": _sum("margen_bruto"), "__ventas": _sum("subtotal")}},
            lambda: div("__margen", "__ventas")),
    Measure("costo_ventas", {"fact_ventas": {"__costo_v": _sum("costo_total")}}, _ref("__costo_v")),
    Measure("ticket_promedio", {"fact_ventas": {"__ventas": _sum("subtotal"),
                                                "__n_ventas": lambda: F.count_distinct("venta_id_oltp")}},
            lambda: div("__ventas", "__n_ventas")),
    Measure("unidades_producidas", {"fact_produccion": {"__prod": _sum("cantidad_producida")}}, _ref("__prod")),
    Measure("ordenes_completadas", {"fact_produccion": {"__ordenes": lambda: F.count_distinct("orden_id_oltp")}},
            _ref("__ordenes")),
    Measure("costo_produccion", {"fact_produccion": {"__costo_p": _sum("costo_total")}}, _ref("__costo_p")),
    Measure("costo_materia_prima", {"fact_produccion": {"__mp": _sum("costo_materia_prima")}}, _ref("__mp")),
    Measure("costo_unitario_real", {"fact_produccion": {"__costo_p": _sum("costo_total"),
                                                        "__prod": _sum("cantidad_producida")}},
            lambda: div("__costo_p", "__prod")),
    Measure("entradas_material", {"fact_inventario": {"__ent": _sum_if("cantidad", "tipo_movimiento", "entrada")}},
            _ref("__ent"), {"fact_inventario.tipo_movimiento"}),
    Measure("salidas_material", {"fact_inventario": {"__sal": _sum_if("cantidad", "tipo_movimiento", "salida")}},
            _ref("__sal"), {"fact_inventario.tipo_movimiento"}),
    Measure("compras_material", {"fact_inventario": {"__compras": _sum_if("total_valor", "tipo_movimiento",
                                                                          "entrada")}},
            _ref("__compras"), {"fact_inventario.tipo_movimiento"}),
    Measure("ratio_compras_consumo",
            {"fact_inventario": {"__ent": _sum_if("cantidad", "tipo_movimiento", "entrada"),
                                 "__sal": _sum_if("cantidad", "tipo_movimiento", "salida")}},
            lambda: div("__ent", "__sal"), {"fact_inventario.tipo_movimiento"}),
    Measure("dias_inventario",
            {"fact_inventario": {"__ent": _sum_if("cantidad", "tipo_movimiento", "entrada"),
                                 "__sal": _sum_if("cantidad", "tipo_movimiento", "salida")}},
            lambda: div(blank_sub("__ent", "__sal"), F.col("__sal").cast("double") / 30),
            {"fact_inventario.tipo_movimiento"}),
    Measure("rotacion_materiales",
            {"fact_inventario": {"__ent": _sum_if("cantidad", "tipo_movimiento", "entrada"),
                                 "__sal": _sum_if("cantidad", "tipo_movimiento", "salida")}},
            lambda: div("__sal", blank_add("__ent", blank_sub("__ent", "__sal")).cast("double") / 2),
            {"fact_inventario.tipo_movimiento"}),
    Measure("total_gastos", {"fact_gastos": {"__gastos": _sum("monto")}}, _ref("__gastos")),
    Measure("gastos_fijos", {"fact_gastos": {"__fijos": _sum_if("monto", "tipo_gasto", "fijo")}},
            _ref("__fijos"), {"dim_categoria_gasto.tipo_gasto"}),
    Measure("gastos_variables", {"fact_gastos": {"__variables": _sum_if("monto", "tipo_gasto", "variable")}},
            _ref("__variables"), {"dim_categoria_gasto.tipo_gasto"}),
    Measure("gastos_pct_ventas", {"fact_gastos": {"__gastos": _sum("monto")},
                                  "fact_ventas": {"__ventas": _sum("subtotal")}},
            lambda: div("__gastos", "__ventas")),
    Measure("ventas_anio_previo", {("fact_ventas", YEAR_BEFORE): {"__ventas_anio": _sum("subtotal")}}, _ref("__ventas_anio")),
    Measure("venta_mes_anterior", {("fact_ventas", MONTH_BEFORE): {"__ventas_mes": _sum("subtotal")}}, _ref("__ventas_mes")),
    Measure("pct_variacion_anual", {"fact_ventas": {"__ventas": _sum("subtotal")},
                                    ("fact_ventas", YEAR_BEFORE): {"__ventas_anio": _sum("subtotal")}},
            lambda: div(blank_sub("__ventas", "__ventas_anio"), "__ventas_anio")),
    Measure("pct_variacion_mensual", {"fact_ventas": {"__ventas": _sum("subtotal")},
                                      ("fact_ventas", MONTH_BEFORE): {"__ventas_mes": _sum("subtotal")}},
            lambda: div(blank_sub("__ventas", "__ventas_mes"), "__ventas_mes")),
    Measure("margen_real", {"fact_produccion": {"__costo_p": _sum("costo_total"), "__prod": _sum("cantidad_producida")},
                            "dim_producto": {"__precio": lambda: F.avg(F.col("precio_venta_retail").cast("double"))}},
            lambda: div(blank_sub("__precio", div("__costo_p", "__prod")), "__precio")),
    Measure("stock_vs_reorden", {"fact_produccion": {"__prod": _sum("cantidad_producida")},
                                 ("fact_ventas", ALWAYS): {"__vendido": _sum("cantidad")}},
            lambda: div(blank_sub("__prod", "__vendido"), F.lit(REORDER_POINT))),
]}

# Units below which a product needs to be made again.
REORDER_POINT = 10
# A count over products: those whose units produced minus units sold are below the reorder point.
BELOW_REORDER = "productos_bajo_reorden"

MONEY_MEASURES = {
    "total_ventas", "margen_bruto", "costo_ventas", "costo_produccion", "costo_materia_prima",
    "entradas_material", "salidas_material", "compras_material", "total_gastos", "gastos_fijos",
    "gastos_variables", "ventas_anio_previo", "venta_mes_anterior",
}
COUNT_MEASURES = {"total_unidades", "unidades_producidas", "ordenes_completadas"}


def _split(attr: str) -> tuple[str, str]:
    table, column = attr.split(".", 1)
    return table, column


def alias_of(attr: str) -> str:
    return attr.replace(".", "__")


def _relates(fact: str, attr: str, time: str | None = None) -> bool:
    table, _ = _split(attr)
    return table == fact or table in RELATED.get(fact, {}) and not (time == ALWAYS and table == "dim_tiempo")


def _fact_frame(m: Marts, fact: str, attrs: list[str], time: str | None = None) -> DataFrame:
    """Fact rows with the requested attributes of its related dimensions."""
    df = getattr(m, fact)
    if time in MONTHS:
        # Only months of the calendar take over the sales of earlier ones.
        df = df.withColumn("tiempo_key", date_key(F.add_months(key_date(), MONTHS[time])))
        months = calendar_months(m).select((F.col("anio") * 100 + F.col("mes")).alias("__month"))
        df = df.join(months, F.floor(F.col("tiempo_key") / 100) == F.col("__month"), "left_semi")
    needed: dict[str, list[str]] = {}
    for attr in attrs:
        table, column = _split(attr)
        if table == "dim_tiempo":
            df = df.withColumn(alias_of(attr), CALENDAR[column]())
        elif table == fact:
            df = df.withColumn(alias_of(attr), F.col(column))
        else:
            needed.setdefault(table, []).append(column)
    for table, columns in needed.items():
        key = RELATED[fact][table]
        dim = getattr(m, table)
        dim_key = key if key in dim.columns else dim.columns[0]
        cols = [F.col(dim_key).alias(key)] + [
            F.col(c).alias(alias_of(f"{table}.{c}")) for c in sorted(set(columns))]
        df = df.join(dim.select(*cols), key, "left")
    return df


def _aggregate(m: Marts, fact: str, time: str | None, parts: dict[str, Callable[[], Column]], by: list[str],
               filters: dict[str, list]) -> tuple[list[str], DataFrame]:
    """Columns of ``by`` that reach the fact, and ``parts`` for each group of them."""
    keys = [a for a in by if _relates(fact, a, time)]
    active = {a: values for a, values in filters.items() if _relates(fact, a, time)}
    extra = ["dim_categoria_gasto.tipo_gasto"] if fact == "fact_gastos" else []
    df = _fact_frame(m, fact, list(dict.fromkeys(keys + list(active) + extra)), time)
    if extra:
        df = df.withColumn("tipo_gasto", F.col(alias_of(extra[0])))
    for attr, values in active.items():
        df = df.where(F.col(alias_of(attr)).isin(list(values)))
    names = [alias_of(a) for a in keys]
    return names, df.groupBy(*names).agg(*[fn().alias(name) for name, fn in parts.items()])


def _add(out: DataFrame, out_keys: list[str], keys: list[str], agg: DataFrame, how: str) -> DataFrame:
    """``out`` with the values of ``agg``, joined on the keys that both have; one row without keys goes to all groups."""
    shared = [c for c in keys if c in out_keys]
    values = [c for c in agg.columns if c not in keys and c not in out.columns]
    if not keys:
        for c in values:
            out = out.withColumn(c, agg.select(c).scalar())
        return out
    if not shared:
        raise ValueError("measures from facts with disjoint groupings cannot be combined")
    agg = agg.select(*[F.col(c).alias(f"__key_{c}") if c in shared else F.col(c) for c in keys], *values)
    joined = out.join(agg, [F.col(c).eqNullSafe(F.col(f"__key_{c}")) for c in shared], how)
    return joined.select(*[F.coalesce(c, f"__key_{c}").alias(c) if c in shared else F.col(c)
                           for c in joined.columns if not c.startswith("__key_")])


def _below_reorder(m: Marts, by: list[str], filters: dict[str, list], groups: DataFrame) -> DataFrame:
    """For each of ``groups``, the products whose units produced minus units sold are below the reorder point.

    A product without either counts too, so those at or above the point are taken from all products.
    """
    product, names = "dim_producto.producto_id", [alias_of(a) for a in by]
    nets = []
    for fact, column, sign in (("fact_produccion", "cantidad_producida", 1), ("fact_ventas", "cantidad", -1)):
        keys, units = _aggregate(m, fact, None, {"__net": lambda: F.sum(F.col(column)) * sign}, [*by, product], filters)
        nets.append(_add(groups, names, keys, units, "inner").select(*names, alias_of(product), "__net"))
    enough = nets[0].unionByName(nets[1]).where(F.col(alias_of(product)).isNotNull()).groupBy(
        *names, alias_of(product)).agg(F.sum("__net").alias("__net")).where(F.col("__net") >= REORDER_POINT)
    _, every = _aggregate(m, "dim_producto", None, {"__every": lambda: F.count("*")}, [], filters)
    out = _add(groups, names, names, enough.groupBy(*names).agg(F.count("*").alias("__enough")), "left")
    left = every.select("__every").scalar() - F.coalesce("__enough", F.lit(0))
    return out.select(*names, left.cast("long").alias(BELOW_REORDER))


def summarize(m: Marts, measures: list[str], by: list[str] | None = None,
              filters: dict[str, list] | None = None, groups: DataFrame | None = None) -> DataFrame:
    """Evaluate ``measures`` grouped by ``by`` under ``filters``.

    Returns one row per group with the ``by`` columns (named
    ``dimension__attribute``) and one column per measure.  ``groups``, with these columns,
    names the groups to return; without it, those are returned in which any measure has a value.
    Measures over all dates next to others by date, and ``productos_bajo_reorden``, need ``groups``.
    """
    by, filters = list(by or []), dict(filters or {})
    names = [alias_of(a) for a in by]
    chosen = [MEASURES[name] for name in measures if name != BELOW_REORDER]
    # One aggregation for each fact, time and set of filters that measures ignore.
    parts: dict[tuple[str, str | None, frozenset], dict[str, Callable[[], Column]]] = {}
    for ms in chosen:
        for at, aggregates in ms.parts.items():
            fact, time = at if isinstance(at, tuple) else (at, None)
            parts.setdefault((fact, time, frozenset(ms.ignores) & frozenset(filters)), {}).update(aggregates)
    for attr in by:
        if parts and not any(_relates(fact, attr, time) for fact, time, _ in parts):
            raise ValueError(f"{attr} is related to none of the requested measures")
    if groups is None and (len(chosen) < len(measures) or by and any(time == ALWAYS for _, time, _ in parts)):
        raise ValueError("these measures need the groups to return")

    frames = [_aggregate(m, fact, time, aggregates, by, {a: v for a, v in filters.items() if a not in ignored})
              for (fact, time, ignored), aggregates in sorted(parts.items(), key=lambda part: (part[0][0], str(part[0][1]), sorted(part[0][2])))]
    if len(chosen) < len(measures):
        frames.append((names, _below_reorder(m, by, filters, groups)))
    if groups is None:
        # The fact with the most grouping keys first: those without any only add values to its groups.
        frames.sort(key=lambda frame: -len(frame[0]))
        (out_keys, out), *frames = frames
    else:
        out_keys, out = names, groups.select(*names)
    for keys, agg in frames:
        out = _add(out, out_keys, keys, agg, "full_outer" if groups is None else "left")
        out_keys = list(dict.fromkeys(out_keys + keys))

    values = []
    for name in measures:
        expr = F.col(name) if name == BELOW_REORDER else MEASURES[name].final()
        if name in MONEY_MEASURES:
            expr = money(expr)
        elif name in COUNT_MEASURES:
            expr = expr.cast("long")
        values.append(expr.alias(name))
    result = out.select(*names, *values)
    if groups is not None:
        return result
    return result.where(F.coalesce(*[F.col(name).cast("double") for name in measures]).isNotNull())


def to_long(df: DataFrame, visual: str, group: Column | None, measures: list[str],
            keep_nulls: bool = False) -> DataFrame:
    """Report dataset in long form: (visual, grupo, medida, valor double)."""
    g = group if group is not None else F.lit(None).cast("string")
    stacked = df.select(
        F.lit(visual).alias("visual"), g.alias("grupo"),
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("medida"), F.col(name).cast("double").alias("valor"))
            for name in measures
        ])).alias("mv"),
    ).select("visual", "grupo", "mv.medida", "mv.valor")
    return stacked if keep_nulls else stacked.where(F.col("valor").isNotNull())
