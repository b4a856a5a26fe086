"""The change intake log: one typed record per request, and typed field readers.

Requests arrive as JSON objects typed into forms: numbers may come as text,
text carries stray spaces, empty strings stand for absent values, and some
records are truncated or replayed. Parsing turns each distinct request into a
map of cleaned text fields; the readers below turn fields into typed columns
together with a flag telling whether a present value was unreadable.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The request kinds the intake accepts.
KINDS = (
    "order.create",
    "order.update",
    "ledger.order.update",
    "order.delete",
    "dispatch.create",
    "dispatch.update",
    "dispatch.delete",
    "delivery.create",
    "delivery.update",
    "delivery.delete",
    "payment.create",
    "payment.update",
    "payment.delete",
    "ledger.payment.update",
    "advance.create",
    "advance.update",
    "advance.delete",
    "advance.adjust",
    "advance.adjustment.delete",
    "dealer.create",
    "dealer.delete",
    "product.create",
    "product.delete",
    "employee.create",
    "employee.delete",
    "transport.create",
    "transport.delete",
)

# Keeps, for every key, only its last occurrence in the payload, then trims each
# value (any Unicode white space) and turns empty text into NULL.
_CLEAN_FIELDS = r"""
CASE WHEN size(array_distinct(map_keys(_m))) = size(_m)
THEN transform_values(_m, (k, v) -> nullif(regexp_replace(v, '(?U)^\\s+|\\s+$', ''), ''))
ELSE map_from_entries(
  transform(
    filter(map_entries(_m), (e, i) ->
      NOT exists(slice(map_entries(_m), i + 2, size(map_entries(_m)) - i - 1), x -> x.key = e.key)),
    e -> struct(e.key AS key,
                nullif(regexp_replace(e.value, '(?U)^\\s+|\\s+$', ''), '') AS value))) END
"""


def first_per_request(raw: DataFrame) -> DataFrame:
    """One row per request_id: the one with the lowest seq.

    Replays are copies of the same request, so a partial aggregate per
    request_id removes them before the shuffle even when one id repeats often.
    """
    cols = [c for c in raw.columns if c != "request_id"]
    return raw.groupBy("request_id").agg(F.min_by(F.struct(*cols), "seq").alias("_r")).select(
        "request_id", "_r.*"
    )


def parse_change_requests(raw: DataFrame, kinds: tuple[str, ...] | None = None) -> DataFrame:
    """Typed requests: request_id, seq, kind, target_id, received_at, fields, valid.

    ``fields`` maps each top-level payload key to its value as cleaned text; it
    is NULL, and ``valid`` false, when the payload is not a JSON object or the
    kind is not a known one. ``payload`` is kept for quarantine.

    The payload is parsed before the per-request aggregate, so ``fields`` is
    an output of that aggregate: filters on fields used later cannot be
    rewritten into repeated JSON parsing of the payload.
    """
    if kinds is not None:
        raw = raw.where(F.col("kind").isin(*kinds))
    parsed = raw.select(
        "request_id", "seq", "kind", "target_id", "payload", "received_at",
        F.from_json("payload", "map<string,string>").alias("_m"),
    )
    valid = F.col("_m").isNotNull() & F.col("kind").isin(*KINDS)
    typed = parsed.select(
        "request_id",
        "seq",
        "kind",
        "target_id",
        "received_at",
        F.when(valid, F.expr(_CLEAN_FIELDS)).alias("fields"),
        valid.alias("valid"),
        "payload",
    )
    return first_per_request(typed)


def parsed_view(parsed: DataFrame) -> DataFrame:
    return parsed.select("request_id", "seq", "kind", "target_id", "received_at", "fields", "valid")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Invalid requests with their raw payload and the reason they were refused."""
    return parsed.where(~F.col("valid")).select(
        "request_id",
        "seq",
        "kind",
        "payload",
        F.when(~F.col("kind").isin(*KINDS), F.lit("unknown_kind"))
        .otherwise(F.lit("payload_not_a_json_object"))
        .alias("reason"),
    )


# ---------------------------------------------------------------- field readers


def text(name: str) -> Column:
    """A field as cleaned text (NULL when absent, null or blank)."""
    return F.try_element_at(F.col("fields"), F.lit(name))


@dataclass(frozen=True)
class Typed:
    """A typed field and whether a present value failed to read."""

    value: Column
    bad: Column


def whole(name: str) -> Typed:
    """A whole number written as a JSON number or as digits."""
    raw = text(name)
    d = raw.try_cast("decimal(38,6)")
    ok = d.isNotNull() & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18))
    return Typed(F.when(ok, d.cast("bigint")), raw.isNotNull() & ~ok)


def decimal2(name: str, precision: int = 10) -> Typed:
    """Money: any numeric text, rounded half up to two places."""
    raw = text(name)
    d = raw.try_cast("decimal(38,10)")
    v = F.round(d, 2).try_cast(f"decimal({precision},2)")
    return Typed(v, raw.isNotNull() & v.isNull())


def timestamp(name: str) -> Typed:
    raw = text(name)
    v = raw.try_cast("timestamp_ntz")
    return Typed(v, raw.isNotNull() & v.isNull())


def day(name: str) -> Typed:
    raw = text(name)
    v = raw.try_cast("date")
    return Typed(v, raw.isNotNull() & v.isNull())


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when every check passes."""
    out = None
    for failed, reason in checks:
        out = F.when(failed, F.lit(reason)) if out is None else out.when(failed, F.lit(reason))
    return out.otherwise(F.lit(None).cast("string"))


def beyond_int(f) -> Column:
    """Whether a readable whole number is too large for a quantity column."""
    return f.value.isNotNull() & f.value.try_cast("int").isNull()


def any_bad(*typed: Typed) -> Column:
    out = F.lit(False)
    for t in typed:
        out = out | t.bad
    return out
