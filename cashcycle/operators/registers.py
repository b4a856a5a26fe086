"""Master lists and joined registers, as the back-office screens list them.

Each function takes the table bundle ``t`` (table name -> DataFrame) and
returns one DataFrame. Registers are returned unsorted; a consumer that
pages through them sorts at presentation time, which keeps the job free of a
global sort over the largest tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions.rules import is_blank
from cashcycle.sources import changes as C


def _display_code(code: str, prefix: str) -> F.Column:
    return F.when(is_blank(code), F.concat(F.lit(prefix), F.col("id").cast("string"))).otherwise(F.col(code))


def dealer_list(t: dict[str, DataFrame]) -> DataFrame:
    """Every dealer with its display code, name and phone aliases and party label."""
    d = t["dealers"]
    return d.select(
        "id",
        _display_code("dealer_code", "Deal").alias("display_code"),
        "dealer_name",
        F.col("dealer_name").alias("name"),
        "phone",
        F.col("phone").alias("mobile"),
        F.when(F.col("party_type") == "NON_PACS", F.lit("Non-PACS")).otherwise(F.lit("PACS")).alias("party_label"),
        "address",
        "district",
        "state",
        "credit_limit",
        F.when(is_blank("active_flag"), F.lit("Y")).otherwise(F.col("active_flag")).alias("active_flag"),
        "total_selling_bags",
    )


def product_list(t: dict[str, DataFrame]) -> DataFrame:
    """Every product; a missing code shows as Pro + the id."""
    p = t["products"]
    return p.select(
        "id",
        _display_code("product_code", "Pro").alias("display_code"),
        "name",
        "category",
        "unit",
        "hsn",
        "mrp",
        "rate",
        "gst",
        "active_qty",
        F.coalesce(F.col("active_flag"), F.lit("Y")).alias("active_flag"),
    )


def employee_list(t: dict[str, DataFrame]) -> DataFrame:
    """Employees; a missing code shows as Emp + the id padded to at least 3 digits."""
    e = t["employees"]
    return e.select(
        "id",
        F.when(is_blank("emp_code"), F.format_string("Emp%03d", F.col("id")))
        .otherwise(F.col("emp_code"))
        .alias("display_code"),
        "name",
        "mobile",
        "designation",
        "region_district",
        "zm_name",
        "active_flag",
        "created_at",
    )


def transport_list(t: dict[str, DataFrame]) -> DataFrame:
    """Every carrier as stored."""
    return t["transport"].select("id", "transport_name", "contact_person", "mobile", "created_at")


def _dealer_cols(t, name_as="dealer_name", phone_as="mobile", extra=()):
    return t["dealers"].select(
        F.col("id").alias("_dealer_key"),
        F.col("dealer_name").alias(name_as),
        F.col("phone").alias(phone_as),
        *extra,
    )


def _product_cols(t, with_code=True):
    cols = [F.col("id").alias("_product_key"), F.col("name").alias("product_name")]
    if with_code:
        cols.append(F.col("product_code"))
    return t["products"].select(*cols)


def order_register(t: dict[str, DataFrame]) -> DataFrame:
    """Every order with its dealer, product and rep names and codes."""
    o = t["dealer_orders"]
    e = t["employees"].select(
        F.col("id").alias("_emp_key"),
        F.col("name").alias("employee_name"),
        F.col("emp_code").alias("employee_code"),
    )
    return (
        o.join(_dealer_cols(t), o.dealer_id == F.col("_dealer_key"), "left")
        .join(_product_cols(t), o.product_id == F.col("_product_key"), "left")
        .join(e, o.employee_id == F.col("_emp_key"), "left")
        .drop("_dealer_key", "_product_key", "_emp_key")
    )


def payment_register(t: dict[str, DataFrame]) -> DataFrame:
    """Every payment with its order's money and status, dealer, rep and zone manager."""
    p = t["payments"]
    o = t["dealer_orders"].select(
        F.col("id").alias("_order_key"),
        F.col("amount").alias("invoice_amount"),
        F.col("outstanding"),
        F.col("payment_status"),
        F.col("employee_id").alias("_emp_id"),
        F.col("dealer_id").alias("_dealer_id"),
    )
    e = t["employees"].select(F.col("id").alias("_emp_key"), F.col("name").alias("rdm_name"), "zm_name")
    return (
        p.join(o, p.order_id == F.col("_order_key"), "left")
        .join(e, F.col("_emp_id") == F.col("_emp_key"), "left")
        .join(_dealer_cols(t), F.col("_dealer_id") == F.col("_dealer_key"), "left")
        .select(
            "id", "order_id", "amount", "mode", "reference_no", "status", "notes", "date",
            "invoice_amount", "outstanding", "payment_status", "rdm_name", "zm_name", "dealer_name", "mobile",
        )
    )


def dispatch_register(t: dict[str, DataFrame]) -> DataFrame:
    """Dispatches whose order and dealer exist, with the order's figures."""
    d = t["dispatch"]
    o = t["dealer_orders"].select(
        F.col("id").alias("_order_key"),
        F.col("amount").alias("total_amount"),
        F.col("status").alias("order_status"),
        F.col("qty").alias("order_qty"),
        F.col("pending_qty"),
        F.col("product_id").alias("_product_id"),
        F.col("dealer_id").alias("_dealer_id"),
    )
    return (
        d.join(o, d.order_id == F.col("_order_key"), "inner")
        .join(_dealer_cols(t), F.col("_dealer_id") == F.col("_dealer_key"), "inner")
        .join(_product_cols(t), F.col("_product_id") == F.col("_product_key"), "left")
        .select(
            *[d[c] for c in d.columns],
            "total_amount", "order_status", "order_qty", "pending_qty",
            "product_name", "product_code", "dealer_name", "mobile",
        )
    )


def delivery_register(t: dict[str, DataFrame]) -> DataFrame:
    """Delivery proofs whose order and dealer exist, with the order's quantities."""
    p = t["delivery_proof"]
    o = t["dealer_orders"].select(
        F.col("id").alias("_order_key"),
        F.col("qty").alias("order_qty"),
        F.col("pending_qty").alias("order_pending_qty"),
        F.col("product_id").alias("_product_id"),
        F.col("dealer_id").alias("_dealer_id"),
    )
    return (
        p.join(o, p.order_id == F.col("_order_key"), "inner")
        .join(_dealer_cols(t), F.col("_dealer_id") == F.col("_dealer_key"), "inner")
        .join(_product_cols(t, with_code=False), F.col("_product_id") == F.col("_product_key"), "left")
        .select(*[p[c] for c in p.columns], "order_qty", "order_pending_qty", "product_name", "dealer_name", "mobile")
    )


def adjusted_per_advance(t: dict[str, DataFrame]) -> DataFrame:
    """advance_payment_id -> sum of its positive adjustments (negative reversals ignored)."""
    a = t["advance_payment_adjustments"]
    return a.groupBy(F.col("advance_payment_id").alias("_advance_key")).agg(
        F.sum(F.when(F.col("adjusted_amount") > 0, F.col("adjusted_amount")).otherwise(F.lit(0))).alias(
            "_adjusted"
        )
    )


def _with_adjusted(advances: DataFrame, t) -> DataFrame:
    adj = adjusted_per_advance(t)
    adjusted = F.coalesce(F.col("_adjusted"), F.lit(0)).cast("decimal(22,2)")
    return (
        advances.join(adj, advances.id == F.col("_advance_key"), "left")
        .withColumn("adjusted_amount", adjusted)
        .withColumn("available_balance", (F.col("amount") - F.col("adjusted_amount")).cast("decimal(23,2)"))
        .drop("_advance_key", "_adjusted")
    )


def advance_register(t: dict[str, DataFrame]) -> DataFrame:
    """Every advance with its dealer, the part set against orders and what is left."""
    a = t["advance_payments"]
    d = _dealer_cols(t, phone_as="dealer_phone")
    out = _with_adjusted(a, t).join(d, F.col("dealer_id") == F.col("_dealer_key"), "left")
    return out.select(*a.columns, "dealer_name", "dealer_phone", "adjusted_amount", "available_balance")


def advance_detail(t: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """The advances named by ``ids`` (column ``id``), flagging ids that match none."""
    a = t["advance_payments"]
    found = _with_adjusted(a, t).select(
        F.col("id").alias("_advance_id"),
        "dealer_id", "amount", "mode", "reference_no", "remarks", "payment_date", "created_at",
        "adjusted_amount", "available_balance",
    )
    return (
        ids.select("id")
        .distinct()
        .join(found, F.col("id") == F.col("_advance_id"), "left")
        .withColumn("found", F.col("_advance_id").isNotNull())
        .select(
            "id", "found", "dealer_id", "amount", "mode", "reference_no", "remarks", "payment_date",
            "created_at", "adjusted_amount", "available_balance",
        )
    )


def adjustment_targets(requests: DataFrame) -> DataFrame:
    """Advance ids named by adjustment requests, as read from the intake log."""
    return (
        requests.where((F.col("kind") == "advance.adjust") & F.col("target_id").isNotNull())
        .select(F.col("target_id").alias("id"))
        .distinct()
    )


def adjustment_history(t: dict[str, DataFrame], advance_ids: list[int] | None = None) -> DataFrame:
    """Every adjustment, or those of the named advances, with its order's date, its order's dealer and the linked payment."""
    a = t["advance_payment_adjustments"]
    if advance_ids is not None:
        a = a.where(F.col("advance_payment_id").isin(list(advance_ids)))
    o = t["dealer_orders"].select(F.col("id").alias("_order_key"), "order_date", F.col("dealer_id").alias("_dealer_id"))
    p = t["payments"].select(F.col("id").alias("_payment_key"))
    return (
        a.join(o, a.order_id == F.col("_order_key"), "left")
        .join(_dealer_cols(t), F.col("_dealer_id") == F.col("_dealer_key"), "left")
        .join(p, a.payment_id == F.col("_payment_key"), "left")
        .select(
            a.id, "advance_payment_id", a.order_id, F.col("_payment_key").alias("payment_id"),
            "adjusted_amount", "adjustment_date", "created_at", "order_date", "dealer_name",
        )
    )


def search_advances(t: dict[str, DataFrame], text: str, day=None) -> DataFrame:
    """Advances whose dealer name contains ``text`` ignoring case, optionally on one payment day."""
    a = t["advance_payments"]
    if day is not None:
        a = a.where(F.to_date("payment_date") == F.lit(str(day)).cast("date"))
    d = t["dealers"].where(F.lower("dealer_name").contains(text.lower())).select(
        F.col("id").alias("_dealer_key"), "dealer_name"
    )
    return (
        _with_adjusted(a.join(d, a.dealer_id == F.col("_dealer_key"), "inner"), t)
        .select("id", "dealer_id", "dealer_name", "amount", "adjusted_amount", "available_balance", "payment_date")
    )


# ------------------------------------------------------------ request lookups


def _raw_field(name: str) -> F.Column:
    """A payload field exactly as sent (untrimmed), read from the raw JSON; of a repeated key, the last value."""
    return F.from_json("payload", f"`{name}` string")[name]


def dealer_keys(dealers: DataFrame) -> DataFrame:
    """Lower-cased lookup key -> lowest dealer id, over id, code and 'deal' + id."""
    code = F.lower(F.trim(F.col("dealer_code")))
    keys = F.array(
        F.col("id").cast("string"),
        F.when(code != "", code),
        F.concat(F.lit("deal"), F.col("id").cast("string")),
    )
    return (
        dealers.select("id", F.explode(keys).alias("key"))
        .where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.min("id").alias("resolved_dealer_id"))
    )


def normalize_token(token: F.Column) -> F.Column:
    return F.lower(F.regexp_replace(token, r"(?U)^\s+|\s+$", ""))


def resolve_dealers(requests: DataFrame, dealers: DataFrame, token_col: str = "token") -> DataFrame:
    """Add ``dealer_id`` resolved from a typed token by id, code or 'deal' + id."""
    keys = dealer_keys(dealers)
    norm = normalize_token(F.col(token_col))
    return (
        requests.withColumn("_token_key", F.when(norm != "", norm))
        .join(keys, F.col("_token_key") == keys.key, "left")
        .withColumnRenamed("resolved_dealer_id", "dealer_id")
        .drop("_token_key", "key")
    )


def resolve_dealer_tokens(raw_requests: DataFrame, dealers: DataFrame) -> DataFrame:
    """Order bookings' dealer tokens resolved to dealer ids."""
    reqs = C.parse_change_requests(raw_requests, ("order.create",)).where("valid")
    with_token = reqs.select("request_id", _raw_field("dealer").alias("token"))
    return resolve_dealers(with_token, dealers).select("request_id", "token", "dealer_id")


def lookup_employees(raw_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Employees named by id in order requests, flagging ids that match none."""
    reqs = C.parse_change_requests(raw_requests, ("order.create", "order.update")).where("valid")
    emp = C.whole("employee_id")
    ids = reqs.select(emp.value.alias("id")).where(F.col("id").isNotNull()).distinct()
    e = employees.select(F.col("id").alias("_emp_key"), "emp_code", "name", "mobile", "designation", "zm_name")
    return ids.join(e, ids.id == F.col("_emp_key"), "left").select(
        "id", F.col("_emp_key").isNotNull().alias("found"), "emp_code", "name", "mobile", "designation", "zm_name"
    )


def with_default_rates(reqs: DataFrame, products: DataFrame) -> DataFrame:
    """Add product_id, rate and rate_source to parsed booking requests.

    An entered rate (a number or numeric text) wins, rounded half up to two
    places; with none entered the product's list rate is used. Text that is not
    a number counts as entered but unreadable, giving no rate.
    """
    pid = C.whole("product_id")
    rate = C.decimal2("rate")
    p = products.select(F.col("id").alias("_product_key"), F.col("rate").alias("_list_rate"))
    entered = C.text("rate").isNotNull()
    out = reqs.withColumn("product_id", pid.value).withColumn("_entered_rate", rate.value).withColumn(
        "_rate_entered", entered
    )
    out = out.join(p, F.col("product_id") == F.col("_product_key"), "left")
    final_rate = F.when(F.col("_rate_entered"), F.col("_entered_rate")).otherwise(F.col("_list_rate"))
    return (
        out.withColumn("rate", final_rate.cast("decimal(10,2)"))
        .withColumn(
            "rate_source",
            F.when(F.col("rate").isNull(), F.lit(None).cast("string"))
            .when(F.col("_rate_entered"), F.lit("entered"))
            .otherwise(F.lit("list")),
        )
        .drop("_product_key", "_list_rate", "_entered_rate", "_rate_entered")
    )


def default_order_rates(raw_requests: DataFrame, products: DataFrame) -> DataFrame:
    """Booking requests' rates: the entered rate, else the product's list rate."""
    reqs = C.parse_change_requests(raw_requests, ("order.create",)).where("valid")
    return with_default_rates(reqs, products).select("request_id", "product_id", "rate", "rate_source")
