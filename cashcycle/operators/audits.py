"""Audits over the stored tables: constraint breaches, double submissions, duplicate dealers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcycle.functions.checkpoints import materialize
from cashcycle.functions.components import connected_components
from cashcycle.sources import schemas

_MASTERS = ("dealers", "products", "employees", "transport")  # few ids, named by many rows
_FEW = 1_000_000  # missing references that every task can hold


def check_constraints(t: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, rule) for every breach of keys, NOT NULL, lengths, domain and foreign keys.

    Parquet enforces none of the layout's constraints, so they are checked
    here. Counting each table's ids together with all references to them finds
    the repeated keys and the references that name no row. This needs no
    sorting, and a dealer with a large share of the orders is one value in it.
    The rows behind the missing references are then looked up in their tables.
    """
    counts = []
    for name in schemas.BUSINESS_TABLES:
        keys = [t[name].select("id", F.lit(1).alias("rows"))]
        keys += [t[child].select(F.col(column).alias("id"), F.lit(0).alias("rows")).where("id IS NOT NULL")
                 for child, column, parent in schemas.FOREIGN_KEYS if parent == name]
        named = reduce(DataFrame.unionByName, keys)
        if name not in _MASTERS:  # nearly as many ids as rows: as many tasks as it takes to read them, so that none grows with the tables
            named = named.repartition(named.rdd.getNumPartitions(), "id")
        counted = named.groupBy("id").agg(F.sum("rows").alias("rows"))
        counts.append(counted.where("id IS NULL OR rows != 1").select(F.lit(name).alias("table_name"), "id", "rows"))
    wrong = materialize(reduce(DataFrame.unionByName, counts))
    missing = wrong.where("rows = 0")
    few = missing.count() <= _FEW
    found = [wrong.where("rows > 0").select("table_name", "id", F.lit("primary_key").alias("rule"))]
    for name in schemas.BUSINESS_TABLES:
        rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in schemas.required_columns(name) if c != "id"]
        rules += [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in schemas.text_lengths(name).items()]
        if name == "dealers":
            rules.append(F.when(~F.col("party_type").isin(*schemas.PARTY_TYPES), F.lit("domain:party_type")))
        found.append(t[name].select(F.lit(name).alias("table_name"), "id", F.explode(F.array_compact(F.array(*rules))).alias("rule")))
    for child, column, parent in schemas.FOREIGN_KEYS:
        absent = missing.where(F.col("table_name") == parent).select(F.col("id").alias("_absent"))
        rows = t[child].join(F.broadcast(absent) if few else absent, F.col(column) == F.col("_absent"), "left_semi")
        found.append(rows.select(F.lit(child).alias("table_name"), "id", F.lit(f"foreign_key:{column}").alias("rule")))
    return reduce(DataFrame.unionByName, found).distinct()


def _repeats(df: DataFrame, kind: str, keys: list[str], time_col: str, window_seconds: int) -> DataFrame:
    """Rows whose previous row in the same key group (by time, id) is at most the window earlier."""
    w = Window.partitionBy(*keys).orderBy(time_col, "id")
    rows = df.where(F.col(time_col).isNotNull()).select(
        "id",
        *keys,
        F.col(time_col).alias("_time"),
        F.lag("id").over(w).alias("_prev_id"),
        F.lag(time_col).over(w).alias("_prev_time"),
    )
    gap = F.timestamp_diff("SECOND", F.col("_prev_time"), F.col("_time"))
    micros = F.timestamp_diff("MICROSECOND", F.col("_prev_time"), F.col("_time"))
    return rows.where(F.col("_prev_id").isNotNull() & (micros <= F.lit(window_seconds * 1_000_000))).select(
        F.lit(kind).alias("kind"), "id", F.col("_prev_id").alias("original_id"), gap.cast("bigint").alias("gap_seconds")
    )


def repeated_postings(t: dict[str, DataFrame], window_minutes: int = 10) -> DataFrame:
    """Payments and dispatches repeating an earlier posting within minutes (double submission).

    Rows match on every business field (NULLs equal); within a match group the
    nearest earlier row is the previous one in (time, id) order.
    """
    secs = window_minutes * 60
    pay = _repeats(t["payments"], "payment", ["order_id", "amount", "mode", "reference_no"], "date", secs)
    disp = _repeats(
        t["dispatch"],
        "dispatch",
        ["order_id", "dispatch_qty", "invoice_no", "transport_name", "vehicle_no", "lr_no", "eway_bill", "dispatch_date"],
        "created_at",
        secs,
    )
    return pay.unionByName(disp)


def _phone_key(phone) -> F.Column:
    digits = F.regexp_replace(phone, r"\D", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def _name_key(name) -> F.Column:
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def dealer_duplicate_clusters(t: dict[str, DataFrame]) -> DataFrame:
    """Dealers linked transitively by a shared phone key or the same name key in the same district.

    Each key group becomes a star: every member links to the group's smallest
    id, so a group of n dealers gives n links rather than n² pairs. The clusters
    are the connected components of the links.
    """
    d = t["dealers"].select("id", _phone_key(F.col("phone")).alias("_pk"),
                            _name_key(F.col("dealer_name")).alias("_nk"), "district")
    groups = [
        d.where(F.col("_pk").isNotNull()).select("id", F.concat(F.lit("p:"), F.col("_pk")).alias("_g")),
        d.where(F.col("_nk").isNotNull() & F.col("district").isNotNull()).select(
            "id", F.concat(F.lit("n:"), F.to_json(F.array("_nk", "district"))).alias("_g")
        ),
    ]
    members = groups[0].unionByName(groups[1])
    hubs = members.groupBy("_g").agg(F.min("id").alias("_hub"))
    star = members.join(hubs, "_g").where(F.col("id") != F.col("_hub")).select(F.col("id").alias("src"), F.col("_hub").alias("dst"))
    labels = connected_components(star).toDF("id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").where(F.col("size") >= 2).select(
        F.col("id").alias("dealer_id"), F.col("label").alias("cluster_id"), F.col("size").cast("bigint")
    )
