"""Text repair for values that were UTF-8 but got decoded as Latin-1.

An accented letter encoded in UTF-8 is two bytes; read as Latin-1 each byte
becomes its own character, so 'ó' shows up as 'Ã³'.  The repair replaces each
such pair by the letter it came from, in a fixed order, with built-in string
functions (no Python UDF).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Broken pair -> repaired letter, applied in this order: 'Ã' followed by the
# second byte of the UTF-8 encoding of á é í ó ú ñ Á É Í Ó Ú Ñ.
MOJIBAKE_PAIRS = [
    ("\u00c3\u00a1", "\u00e1"), ("\u00c3\u00a9", "\u00e9"), ("\u00c3\u00ad", "\u00ed"),
    ("\u00c3\u00b3", "\u00f3"), ("\u00c3\u00ba", "\u00fa"), ("\u00c3\u00b1", "\u00f1"),
    ("\u00c3\u0081", "\u00c1"), ("\u00c3\u0089", "\u00c9"), ("\u00c3\u008d", "\u00cd"),
    ("\u00c3\u0093", "\u00d3"), ("\u00c3\u009a", "\u00da"), ("\u00c3\u0091", "\u00d1"),
]


def repair_text(c: str | Column) -> Column:
    """Ordered replacement of the broken pairs; other text is left untouched."""
    out = F.col(c) if isinstance(c, str) else c
    for broken, fixed in MOJIBAKE_PAIRS:
        out = F.replace(out, F.lit(broken), F.lit(fixed))
    return out
