"""Column expressions shared by the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spanish month names, January to December, used in report titles.
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# KPI arrow and colour for a change that is zero or positive, and for a fall.
ARROW_UP, ARROW_DOWN = "▲", "▼"
COLOR_UP, COLOR_DOWN = "Green", "Red"

# Customer type and sale type codes of the source catalogues.
CUSTOMER_TYPE_NAMES = {1: "Retail", 2: "Mayorista"}
SALE_TYPE_NAMES = {1: "Contado", 2: "Crédito"}

# Units of measure by code: (name, abbreviation).
UNIT_NAMES = {
    1: ("planchas", "pl"), 2: ("caja", "cj"), 3: ("rollos", "rl"), 4: ("unidades", "und"),
    5: ("pares", "pr"), 6: ("metros", "mt"), 7: ("litros", "lt"), 8: ("kilos", "kg"),
}

# Sale type code of a credit sale and of a cash sale.
CREDIT_SALE, CASH_SALE = 2, 1


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Cast to a decimal amount."""
    return col_of(c).cast(T.DecimalType(precision, scale))


def div(a: str | Column, b: str | Column) -> Column:
    """Guarded ratio: null when ``a`` is null, 0 when ``b`` is null or 0, else a / b."""
    a, b = col_of(a), col_of(b)
    return (
        F.when(a.isNull(), F.lit(None).cast("double"))
        .when(b.isNull() | (b == 0), F.lit(0.0))
        .otherwise(a.cast("double") / b.cast("double"))
    )


def blank_sub(a: str | Column, b: str | Column) -> Column:
    """a − b where a missing value counts as 0, except that both missing stays missing."""
    a, b = col_of(a), col_of(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )


def blank_add(a: str | Column, b: str | Column) -> Column:
    """a + b where a missing value counts as 0, except that both missing stays missing."""
    a, b = col_of(a), col_of(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    )


def date_key(c: str | Column) -> Column:
    """Calendar key yyyymmdd as an integer."""
    d = col_of(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_index(year: str | Column, month: str | Column) -> Column:
    """Months since year 0, so that the previous month is ``index − 1``."""
    return (col_of(year) * 12 + col_of(month) - 1).cast("int")


def english_month(month: str | Column) -> Column:
    """English month name ('March') of a month number."""
    return F.date_format(F.make_date(F.lit(2000), col_of(month), F.lit(1)), "MMMM")


def spanish_month(month: str | Column) -> Column:
    """Lower-case Spanish month name of a month number."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.element_at(names, col_of(month).cast("int"))


def code_name(code: str | Column, names: dict[int, str]) -> Column:
    """Map a catalogue code to its name; unknown codes give null."""
    c = col_of(code)
    expr = None
    for key, value in names.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return expr.otherwise(F.lit(None).cast("string"))


def kpi_arrow(ratio: str | Column) -> Column:
    return F.when(F.coalesce(col_of(ratio), F.lit(0.0)) >= 0, ARROW_UP).otherwise(ARROW_DOWN)


def kpi_color(ratio: str | Column) -> Column:
    return F.when(F.coalesce(col_of(ratio), F.lit(0.0)) >= 0, COLOR_UP).otherwise(COLOR_DOWN)


def line_amount(subtotal: str = "subtotal", qty: str = "cantidad",
                price: str = "precio_unitario") -> Column:
    """Stored line subtotal, else quantity × unit price (exact)."""
    return F.coalesce(F.col(subtotal).cast(T.DecimalType(18, 2)),
                      (F.col(qty) * F.col(price)).cast(T.DecimalType(18, 2)))
