"""Small raw folders built by tests, with every source table present."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ebanista.sources.schemas import RAW_SCHEMAS

D = Decimal
TS = dt.datetime(2025, 1, 1, 12, 0, 0)


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def write_raw(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write ``tables`` (rows as dicts, missing columns null) as a raw folder."""
    for name in RAW_SCHEMAS:
        schema = RAW_SCHEMAS[name]
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return folder


def producto(i, nombre, costo, retail, mayorista=None, activo=True):
    return {"id": i, "nombre": nombre, "costo_estandar": D(costo), "precio_venta_retail": D(retail),
            "precio_venta_mayorista": D(mayorista or retail), "activo": activo, "created_at": TS}


def venta(i, fecha, cliente=1, tipo=1, total="0", usuario=None):
    return {"id": i, "fecha": day(fecha), "cliente_id": cliente, "tipo_venta_id": tipo,
            "total_venta": D(total), "usuario_id": usuario, "created_at": TS}


def linea(i, venta_id, producto_id, cantidad, precio, subtotal="auto"):
    sub = D(precio) * cantidad if subtotal == "auto" else (None if subtotal is None else D(subtotal))
    return {"id": i, "venta_id": venta_id, "producto_id": producto_id, "cantidad": cantidad,
            "precio_unitario": D(precio), "subtotal": sub, "created_at": TS}


def cliente(i, nombre, tipo=1, documento=None, updated=TS, estado="activo", saldo="0", created=TS):
    return {"id": i, "tipo_cliente_id": tipo, "documento": documento, "nombre": nombre,
            "limite_credito": D("0"), "saldo_pendiente": D(saldo), "estado": estado, "activo": True,
            "created_at": created, "updated_at": updated}
