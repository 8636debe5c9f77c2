"""Ledgers and balances.

In the source database, triggers keep sale totals, finished-goods stock,
material stock, receivable and customer balances and cash sessions current
row by row.  Here each balance is an aggregate over the append-only rows it
is made of, so a rerun over the same rows always gives the same balances.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebanista.config import ship_package
from ebanista.functions.columns import CASH_SALE, CREDIT_SALE, money
from ebanista.plans.marts import PURCHASE_TAG
from ebanista.plans.staging import Staged

D18_2 = T.DecimalType(18, 2)
ENTRADA, SALIDA, AJUSTE = "entrada", "salida", "ajuste"


# ---------------------------------------------------------------- sales

def sold_lines(st: Staged) -> DataFrame:
    """Distinct sale lines that count: positive quantity and a known header."""
    headers = st.venta.select("venta_id")
    return st.detalle_venta.where(F.col("cantidad") > 0).join(headers, "venta_id", "left_semi")


def sale_totals(st: Staged) -> DataFrame:
    """Each sale's total: the sum of its counted line subtotals, 0 without lines."""
    lines = st.detalle_venta.where(F.col("cantidad") > 0)
    per_sale = lines.groupBy("venta_id").agg(F.sum("subtotal").alias("lineas"))
    out = st.venta.select("venta_id").join(per_sale, "venta_id", "left")
    return out.select(
        "venta_id", money(F.coalesce("lineas", F.lit(0))).alias("total_venta")
    )


def sale_stock_deltas(changes: DataFrame) -> DataFrame:
    """Signed finished-stock change per product from sale-line changes.

    ``changes`` has ``op`` ('I' insert, 'D' delete, 'U' update) and the before
    and after images ``old_producto_id, old_cantidad, new_producto_id,
    new_cantidad``.  An insert takes the new quantity out of stock, a delete
    puts the old quantity back, and an update does both, so moving a line to
    another product restocks the old one.
    """
    return stock_images(changes).groupBy("producto_id").agg(
        F.sum(F.when(F.col("vuelve"), F.col("unidades")).otherwise(-F.col("unidades"))).cast("long").alias("delta")
    )


def stock_images(changes: DataFrame) -> DataFrame:
    """The units that each change gives back to a product (``vuelve``) or takes from one."""
    def image(ops: list[str], prefix: str, back: bool) -> Column:
        return F.when(F.col("op").isin(ops), F.struct(
            F.col(f"{prefix}_producto_id").alias("producto_id"), F.lit(back).alias("vuelve"),
            F.col(f"{prefix}_cantidad").cast("long").alias("unidades")))

    images = F.array_compact(F.array(image(["D", "U"], "old", True), image(["I", "U"], "new", False)))
    return changes.select(F.inline(images))


def line_inserts(st: Staged) -> DataFrame:
    """The sale-line table read as a feed of inserts (each counted line once)."""
    lines = sold_lines(st)
    return lines.select(
        F.lit("I").alias("op"),
        F.lit(None).cast("long").alias("old_producto_id"),
        F.lit(None).cast("int").alias("old_cantidad"),
        F.col("producto_id").alias("new_producto_id"),
        F.col("cantidad").alias("new_cantidad"),
    )


def return_stock_deltas(returns: DataFrame, lines: DataFrame) -> DataFrame:
    """Units restocked per product by returns of sale lines.

    ``returns`` has ``detalle_venta_id`` (nullable) and ``cantidad``; a return
    without a line restocks nothing.  Revenue is not touched.
    """
    matched = returns.where(F.col("detalle_venta_id").isNotNull()).join(
        lines.select("detalle_venta_id", "producto_id"), "detalle_venta_id"
    )
    return matched.groupBy("producto_id").agg(F.sum("cantidad").cast("long").alias("delta"))


def product_stock(st: Staged, opening: DataFrame | None = None) -> DataFrame:
    """Finished stock per product: opening + produced − sold (may go negative)."""
    produced = st.produccion.groupBy("producto_id").agg(
        F.sum("cantidad_producida").cast("long").alias("producido")
    )
    sold = sold_lines(st).groupBy("producto_id").agg(F.sum("cantidad").cast("long").alias("vendido"))
    base = st.producto.select("producto_id")
    if opening is not None:
        base = base.join(opening.select("producto_id", "cantidad_disponible"), "producto_id", "left")
    else:
        base = base.withColumn("cantidad_disponible", F.lit(0).cast("long"))
    out = base.join(produced, "producto_id", "left").join(sold, "producto_id", "left")
    p = F.coalesce("producido", F.lit(0)).cast("long")
    v = F.coalesce("vendido", F.lit(0)).cast("long")
    return out.select(
        "producto_id", p.alias("producido"), v.alias("vendido"),
        (F.coalesce("cantidad_disponible", F.lit(0)) + p - v).cast("long").alias("cantidad_disponible"),
        F.lit(0).cast("int").alias("cantidad_reservada"),
        F.lit(5).cast("int").alias("punto_reorden"),
    )


def oversell_detection(st: Staged) -> DataFrame:
    """First day per product whose end-of-day finished stock is below zero."""
    made = st.produccion.select(
        "producto_id", F.col("fecha_produccion").alias("fecha"),
        F.col("cantidad_producida").cast("long").alias("delta"),
    )
    headers = st.venta.select("venta_id", F.col("fecha_venta").alias("fecha"))
    sold = st.detalle_venta.where(F.col("cantidad") > 0).join(headers, "venta_id").select(
        "producto_id", "fecha", (-F.col("cantidad")).cast("long").alias("delta")
    )
    # One row per (product, day) first: the running balance then walks days,
    # not lines, so even the best-selling product has a short, bounded window.
    daily = made.unionByName(sold).where(F.col("fecha").isNotNull()).groupBy(
        "producto_id", "fecha"
    ).agg(F.sum("delta").alias("delta"))
    w = Window.partitionBy("producto_id").orderBy("fecha").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    balance = daily.withColumn("saldo", F.sum("delta").over(w))
    negative = balance.where(F.col("saldo") < 0)
    first = negative.groupBy("producto_id").agg(
        F.min(F.struct("fecha", "saldo")).alias("first")
    )
    return first.select(
        "producto_id", F.col("first.fecha").alias("fecha"),
        F.col("first.saldo").cast("long").alias("saldo"),
    )


# ---------------------------------------------------------------- materials

def material_movements_from_purchases(st: Staged) -> DataFrame:
    """The inbound ledger movement of each purchase, tagged with its source row."""
    c = st.compra_material
    return c.select(
        (F.col("compra_id") * 2).alias("movimiento_id"),
        "fecha", "material_id",
        F.lit(ENTRADA).alias("tipo_movimiento"),
        "cantidad", "precio_unitario",
        F.col("total_compra").cast(T.DecimalType(12, 2)).alias("total_valor"),
        F.lit(PURCHASE_TAG).alias("referencia_tabla"),
        F.col("compra_id").alias("referencia_id"),
    )


def material_flows(movements: DataFrame) -> DataFrame:
    """Inbound and outbound quantity per material; adjustments do not count."""
    t = F.col("tipo_movimiento")
    return movements.groupBy("material_id").agg(
        F.sum(F.when(t == ENTRADA, F.col("cantidad"))).alias("entradas"),
        F.sum(F.when(t == SALIDA, F.col("cantidad"))).alias("salidas"),
    )


def material_stock(st: Staged) -> DataFrame:
    """Stock on hand: opening + inbound − outbound; may be negative."""
    flows = material_flows(st.movimiento_material)
    return stock_from_flows(st.material, flows)


def stock_from_flows(materials: DataFrame, flows: DataFrame) -> DataFrame:
    m = materials.select("material_id", "stock_actual").join(flows, "material_id", "left")
    e = F.coalesce("entradas", F.lit(0)).cast(D18_2)
    s = F.coalesce("salidas", F.lit(0)).cast(D18_2)
    return m.select(
        "material_id", e.alias("entradas"), s.alias("salidas"),
        (F.col("stock_actual") + e - s).cast(D18_2).alias("stock"),
    )


def consumption_expansion(batches: DataFrame, recipes: DataFrame) -> DataFrame:
    """One consumption row per batch and listed material, with batch-total quantities.

    ``recipes`` lists per product the materials a unit needs
    (``producto_id, material_id, cantidad_por_unidad``) and their unit cost.
    Batches are equi-joined to their product's list, so a batch with no list
    yields no rows and nothing is paired with unrelated materials.
    """
    b = batches.select("produccion_id", "producto_id", "cantidad_producida", "created_at")
    out = b.join(recipes, "producto_id")
    qty = (F.col("cantidad_producida") * F.col("cantidad_por_unidad")).cast(T.DecimalType(10, 2))
    return out.select(
        "produccion_id", "material_id",
        qty.alias("cantidad_consumida"),
        F.col("costo_unitario").cast(T.DecimalType(10, 2)).alias("costo_unitario"),
        F.round(qty * F.col("costo_unitario"), 2).cast(T.DecimalType(12, 2)).alias("costo_total"),
        "created_at",
    )


# ---------------------------------------------------------------- credit

def open_receivables(st: Staged, totals: DataFrame, existing: DataFrame | None = None,
                     days: int = 30) -> DataFrame:
    """One pending single-instalment account per credit sale with a positive total.

    Sales that already have an account in ``existing`` (by ``venta_id``) get
    none, so running again with the result as ``existing`` adds nothing.
    """
    credit = st.venta.where(F.col("tipo_venta_id") == CREDIT_SALE).select(
        "venta_id", "cliente_id", "fecha_venta"
    )
    s = credit.join(totals, "venta_id").where(F.col("total_venta") > 0)
    if existing is not None:
        s = s.join(existing.select("venta_id"), "venta_id", "left_anti")
    return s.select(
        "venta_id", "cliente_id",
        F.col("fecha_venta").alias("fecha_emision"),
        F.date_add("fecha_venta", days).alias("fecha_vencimiento"),
        money("total_venta").alias("monto_total"),
        money("total_venta").alias("saldo_pendiente"),
        F.lit("pendiente").alias("estado"),
        F.lit(1).cast("int").alias("numero_cuota"),
        F.lit(1).cast("int").alias("total_cuotas"),
    )


def _allocate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payments with the account that each goes to, from rows sorted by customer and rank.

    An account takes the customer's next payments until their running total reaches
    its balance, so a search in the running totals finds the payment that closes it.  A payment
    closes one account at most, so the accounts that a payment can reach have ranks up to its
    own and have been read before it.  Accounts still open at the end of a batch are carried on.
    """
    carried = np.zeros((3, 0), dtype=np.int64)
    for batch in batches:
        customer, key, cents = (batch.column(c).to_numpy() for c in ("cliente_id", "clave", "centavos"))
        paying = batch.column("es_pago").to_numpy(zero_copy_only=False)
        owner, account, balance = np.concatenate([carried, np.stack([customer, key, cents])[:, ~paying]], axis=1)
        payer, paid = customer[paying], cents[paying]
        running = np.append(0, np.cumsum(paid))
        totals = running.tolist()
        position, spans, left = 0, [], balance.copy()
        for i, first, end, due in zip(range(len(owner)), np.searchsorted(payer, owner).tolist(),
                                      np.searchsorted(payer, owner, side="right").tolist(), balance.tolist()):
            first = max(first, position)
            if first < end:
                position = min(bisect_left(totals, totals[first] + due, first + 1, end + 1), end)
                spans.append((first, position, i))
                left[i] = max(0, due - totals[position] + totals[first])
        keep = (left > 0) & (owner == customer[-1]) if len(customer) else left > 0
        carried = np.stack([owner, account, left])[:, keep]

        begin, end, which = np.array(spans, dtype=np.int64).reshape(-1, 3).T
        taken = np.repeat(which, end - begin)
        at = np.repeat(begin - np.cumsum(end - begin) + (end - begin), end - begin) + np.arange(len(taken))
        before = np.zeros(len(paid), dtype=np.int64)
        before[at] = balance[taken] - running[at] + running[np.repeat(begin, end - begin)]
        goes_to, none = np.zeros(len(paid), dtype=np.int64), np.ones(len(paid), dtype=bool)
        goes_to[at], none[at] = account[taken], False
        payments = batch.filter(pa.array(paying))
        yield pa.RecordBatch.from_arrays([
            payments.column("clave"), payments.column("cliente_id"), payments.column("fecha"), payments.column("centavos"),
            pa.array(goes_to, mask=none), pa.array(np.minimum(paid, before)),
            pa.array(np.maximum(before - paid, 0), mask=none)],
            names=["pago_id", "cliente_id", "fecha", "monto", "venta_id", "aplicado", "saldo"])


def allocate_payments(payments: DataFrame, accounts: DataFrame) -> DataFrame:
    """Give each payment whole to its customer's oldest open account; drop the excess.

    Payments (``pago_id, cliente_id, fecha, monto``, amounts above 0) are applied per customer
    in (fecha, pago_id) order.  The account is the one with a balance left
    that has the earliest ``fecha_emision``, then the smallest ``venta_id``;
    its balance falls by the payment, floored at 0, and ``saldo`` is what remains of it.  A
    payment finding no open account gets a null ``venta_id`` and ``saldo``, and 0 applied.

    The order within a customer is sequential: rows are hash-partitioned by customer, sorted,
    and streamed, so only the accounts still open are held in memory.
    """
    ship_package(payments.sparkSession)

    def ranked(rows: DataFrame, key: str, day: str, amount: str, paying: bool) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("cliente_id").orderBy(day, key))
        return rows.where("cliente_id is not null").select(
            "cliente_id", rank.alias("orden"), F.lit(paying).alias("es_pago"), F.col(key).alias("clave"),
            F.col(day).alias("fecha"), (F.col(amount) * 100).cast("long").alias("centavos"))

    rows = ranked(accounts.where(F.col("saldo_pendiente") > 0), "venta_id", "fecha_emision", "saldo_pendiente", False).unionByName(
        ranked(payments, "pago_id", "fecha", "monto", True))
    given = rows.repartition("cliente_id").sortWithinPartitions("cliente_id", "orden", "es_pago").mapInArrow(
        _allocate, "pago_id long, cliente_id long, fecha date, monto long, venta_id long, aplicado long, saldo long")
    amounts = {c: (F.col(c).cast(D18_2) / 100).cast(D18_2) for c in ("monto", "aplicado", "saldo")}
    return given.withColumns(amounts)


def payment_report(allocated: DataFrame) -> DataFrame:
    """One row with what no account received: payments without an open account, and excess over the balance."""
    open_account = F.col("venta_id").isNotNull()
    lost = F.col("monto") - F.col("aplicado")
    return allocated.agg(
        F.count_if(~open_account).alias("pagos_sin_cuenta"),
        money(F.coalesce(F.sum(F.when(~open_account, F.col("monto"))), F.lit(0))).alias("monto_sin_cuenta"),
        F.count_if(open_account & (lost > 0)).alias("pagos_con_exceso"),
        money(F.coalesce(F.sum(F.when(open_account, lost)), F.lit(0))).alias("exceso_perdido"))


def credit_review(customers: DataFrame, accounts: DataFrame, balances: DataFrame, as_of: str) -> DataFrame:
    """Debt, overdue part, days late and excess over the credit limit of each customer who owes.

    ``customers`` are current rows (raw names), ``balances`` those of ``receivable_balances``.
    """
    day = F.lit(as_of).cast("date")
    late = F.col("fecha_vencimiento") < day
    owed = balances.where("saldo_pendiente > 0").select("venta_id", F.col("saldo_pendiente").alias("saldo"))
    debts = accounts.select("venta_id", "cliente_id", "fecha_vencimiento").join(owed, "venta_id").groupBy("cliente_id").agg(
        F.count("*").alias("cuentas"), F.sum("saldo").alias("deuda"), F.sum(F.when(late, F.col("saldo"))).alias("vencido"),
        F.min(F.when(late, F.col("fecha_vencimiento"))).alias("primera"))
    limits = customers.select(F.col("id").alias("cliente_id"), "limite_credito")
    return limits.join(debts, "cliente_id").select(
        "cliente_id", "cuentas", money("deuda").alias("deuda"), money(F.coalesce("vencido", F.lit(0))).alias("vencido"),
        F.coalesce(F.datediff(day, "primera"), F.lit(0)).cast("int").alias("dias_mora"),
        money("limite_credito").alias("limite_credito"),
        money(F.greatest(F.col("deuda") - F.col("limite_credito"), F.lit(0))).alias("exceso"))


def receivable_balances(accounts: DataFrame, allocated: DataFrame) -> DataFrame:
    """Balance and status of each account after its allocated payments."""
    paid = allocated.where(F.col("venta_id").isNotNull()).groupBy("venta_id").agg(
        F.sum("monto").alias("pagado"), F.count(F.lit(1)).alias("pagos")
    )
    a = accounts.select("venta_id", "monto_total").join(paid, "venta_id", "left")
    pagado = F.coalesce("pagado", F.lit(0)).cast(D18_2)
    saldo = F.greatest(F.col("monto_total") - pagado, F.lit(0)).cast(D18_2)
    has_pay = F.coalesce("pagos", F.lit(0)) > 0
    return a.select(
        "venta_id", money("monto_total").alias("monto_total"), pagado.alias("pagado"),
        saldo.alias("saldo_pendiente"),
        F.when(has_pay & (saldo == 0), "pagado").when(has_pay, "parcial")
        .otherwise("pendiente").alias("estado"),
    )


def customer_balances(customers: DataFrame, allocated: DataFrame) -> DataFrame:
    """Outstanding balance per customer after allocated payments, clamped at 0.

    ``customers`` are current customer rows (raw names: ``id``,
    ``saldo_pendiente`` as the opening balance, ``estado``).
    """
    paid = allocated.where(F.col("venta_id").isNotNull()).groupBy("cliente_id").agg(
        F.sum("monto").alias("pagos"), F.count(F.lit(1)).alias("n")
    )
    c = customers.select(F.col("id").alias("cliente_id"), "saldo_pendiente", "estado").join(
        paid, "cliente_id", "left"
    )
    pagos = F.coalesce("pagos", F.lit(0)).cast(D18_2)
    saldo = F.greatest(F.col("saldo_pendiente") - pagos, F.lit(0)).cast(D18_2)
    return c.select(
        "cliente_id", pagos.alias("pagos"), saldo.alias("saldo_pendiente"),
        F.when((F.coalesce("n", F.lit(0)) > 0) & (saldo == 0), F.lit("activo"))
        .otherwise(F.col("estado")).alias("estado"),
    )


# ---------------------------------------------------------------- cash

def cash_session_totals(st: Staged, totals: DataFrame) -> DataFrame:
    """One session per day with a cash sale or an expense; income and outgo."""
    cash = st.venta.where(F.col("tipo_venta_id") == CASH_SALE).select(
        "venta_id", F.col("fecha_venta").alias("fecha")
    ).join(totals, "venta_id")
    income = cash.groupBy("fecha").agg(F.sum("total_venta").alias("total_ingresos"))
    outgo = st.gasto.groupBy("fecha").agg(F.sum("monto").alias("total_egresos"))
    s = income.join(outgo, "fecha", "full_outer").where(F.col("fecha").isNotNull())
    return s.select(
        "fecha",
        money(F.coalesce("total_ingresos", F.lit(0))).alias("total_ingresos"),
        money(F.coalesce("total_egresos", F.lit(0))).alias("total_egresos"),
    )


def cash_close(sessions: DataFrame, default_opening: str = "2000.00") -> DataFrame:
    """Close sessions: opening = previous day's closing, else the default.

    Consecutive days form one run; a gap restarts from the default.  Sessions
    are one row per calendar day, so the run windows stay small however much
    data the day holds.
    """
    day = F.datediff("fecha", F.lit("1970-01-01").cast("date"))
    by_date = Window.orderBy("fecha")
    s = sessions.withColumn("run", day - F.row_number().over(by_date))
    run = Window.partitionBy("run").orderBy("fecha").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net = F.col("total_ingresos") - F.col("total_egresos")
    opening = F.lit(default_opening).cast(D18_2)
    s = s.withColumn("saldo_final", (opening + F.sum(net).over(run)).cast(D18_2))
    return s.select(
        "fecha",
        (F.col("saldo_final") - net).cast(D18_2).alias("saldo_inicial"),
        "total_ingresos", "total_egresos", "saldo_final",
        F.lit("cerrada").alias("estado"),
    )
