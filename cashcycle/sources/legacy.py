"""Older stored layouts projected onto the current ones.

Tables written by earlier versions of the application use other column names
(``name``/``mobile`` for dealers, ``qty``/``quantity``/``dispatched_qty`` for
dispatches) or lack columns added later. Each table is conformed by one
``select`` built from the columns it has: the first present alias wins and
absent columns take the layout's default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcycle.sources import schemas

# Current column -> older names accepted in its place, in order of preference.
ALIASES = {
    "dealers": {
        "dealer_name": ["dealer_name", "name"],
        "phone": ["phone", "mobile"],
    },
    "dispatch": {
        "dispatch_qty": ["dispatch_qty", "qty", "quantity", "dispatched_qty"],
    },
}

# Defaults for columns an older layout lacks (others become NULL).
DEFAULTS = {
    "dealers": {"party_type": "PACS", "credit_limit": 0, "active_flag": "Y", "total_selling_bags": 0},
    "dispatch": {"dispatch_qty": 0},
}


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Project ``df`` onto ``table``'s current layout."""
    present = set(df.columns)
    aliases = ALIASES.get(table, {})
    defaults = DEFAULTS.get(table, {})
    cols: list[Column] = []
    for col in schemas.layout(table):
        names = [n for n in aliases.get(col.name, [col.name]) if n in present]
        if names:
            value = F.col(names[0])
        elif col.name in defaults:
            value = F.lit(defaults[col.name])
        else:
            value = F.lit(None)
        cols.append(value.cast(col.dtype).alias(col.name))
    return df.select(*cols)


def backfill_payments(legacy: DataFrame) -> DataFrame:
    """Migrate an older payment table to the current payment layout.

    ``mode`` falls back to the old ``method`` and ``date`` to the old
    ``payment_date`` where the newer column is NULL; a present value is never
    overwritten. Columns the old layout lacks take their defaults: status
    'Paid', reference and notes NULL.
    """
    present = set(legacy.columns)

    def pick(new: str, old: str) -> Column:
        parts = [F.col(c) for c in (new, old) if c in present]
        return F.coalesce(*parts) if len(parts) > 1 else (parts[0] if parts else F.lit(None))

    defaults = {"reference_no": None, "status": "Paid", "notes": None}
    cols = []
    for col in schemas.layout("payments"):
        if col.name == "mode":
            value = pick("mode", "method")
        elif col.name == "date":
            value = pick("date", "payment_date")
        elif col.name in present:
            value = F.col(col.name)
        else:
            value = F.lit(defaults.get(col.name))
        cols.append(value.cast(col.dtype).alias(col.name))
    return legacy.select(*cols)
