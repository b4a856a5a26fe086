"""Running sums per key that stay parallel when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FIRST_DAY = "0001-01-01"


def day_of(time: str) -> Column:
    """The calendar day of a time column; rows without a time come first, as in an ascending sort."""
    return F.coalesce(F.to_date(time), F.lit(_FIRST_DAY).cast("date"))


def running_sums(rows: DataFrame, key: str, block: Column, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add running sums per ``key`` in ``order``, the current row included.

    ``sums`` maps each new column to the column it adds up. ``block`` cuts a
    key's rows into consecutive parts and must not fall along ``order``. Rows
    are sorted per key and block only; what came before a block is summed from
    one total per block, which is aggregated before it is shuffled.

    Rows without a key have sums of their own. A column that is never NULL
    tells them apart, so that plain equality joins the openings and the rows
    stay where the sums within their block have put them.
    """
    part = [key, "_keyless", "_block"]
    marked = rows.withColumns({key: F.coalesce(key, F.lit(0)), "_keyless": F.col(key).isNull(), "_block": block})
    totals = marked.groupBy(*part).agg(*[F.sum(value).alias(f"_total_{name}") for name, value in sums.items()])
    earlier = Window.partitionBy(key, "_keyless").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    openings = totals.select(*part, *[F.sum(f"_total_{name}").over(earlier).alias(f"_opening_{name}") for name in sums])
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = marked.select("*", *[F.sum(value).over(inside).alias(f"_inside_{name}") for name, value in sums.items()])
    joined = within.join(openings, part).withColumn(key, F.when(~F.col("_keyless"), F.col(key)))
    return joined.select(
        *rows.columns,
        *[(F.coalesce(f"_opening_{name}", F.lit(0)) + F.coalesce(f"_inside_{name}", F.lit(0))).alias(name) for name in sums])
