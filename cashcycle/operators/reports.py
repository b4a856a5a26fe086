"""Dashboard measures, receivables ageing, incentives, advance balances and top-k lists.

Aggregates over orders are computed per dealer, product or rep first and joined
to the dimension afterwards, so the join sees one row per key instead of one
per order, and a dealer holding a large share of orders is reduced by the
map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashcycle.functions import rules
from cashcycle.functions.rules import date_lit


def _zero(c: str, dtype: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast(dtype).alias(c)


# ----------------------------------------------------------------- dashboard


def order_cube(t: dict[str, DataFrame], as_of=None, with_dispatch: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Orders pre-aggregated per (dealer, product, rep): every dashboard measure's partial sums.

    The dashboard's measures and top lists all roll up from this one aggregate,
    so a dashboard scans the order table once and each list works on at most
    one row per dealer, product and rep combination. ``by`` names further order
    columns to keep apart, such as a month; the lists then rank within them.
    """
    o = t["dealer_orders"]
    owes = F.col("outstanding") > 0
    due = rules.due_date()
    cols = [
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("sales"),
        F.sum("paid_amount").alias("collection"),
        F.sum("outstanding").alias("owed"),
        F.sum(F.when(owes, F.col("outstanding"))).alias("owed_positive"),
        F.sum("qty").alias("bags"),
        F.count_if(owes).alias("owing_orders"),
        F.count_if(F.upper("status") == "PENDING").alias("pending"),
        F.count_if(
            (F.upper("status") == "DELIVERED") | (F.coalesce(F.col("pending_qty"), F.col("qty")) == 0)
        ).alias("delivered"),
        F.count_if(
            (F.coalesce(F.col("delivered_qty"), F.lit(0)) > 0) & (F.coalesce(F.col("pending_qty"), F.lit(0)) > 0)
        ).alias("partial"),
    ]
    if as_of is not None:
        cols += [
            F.sum(F.when(owes & (due < date_lit(as_of)), F.col("outstanding"))).alias("overdue"),
            F.count_if(owes & (due <= date_lit(as_of))).alias("reminders"),
        ]
    if with_dispatch:
        dispatched = t["dispatch"].select(F.col("order_id").alias("_dispatched_order")).distinct()
        o = o.join(dispatched, o.id == F.col("_dispatched_order"), "left")
        cols.append(F.count_if(F.col("_dispatched_order").isNotNull()).alias("dispatched"))
    return o.groupBy(*by, "dealer_id", "product_id", "employee_id").agg(*cols)


def kpi_totals(cube: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The headline measures that come from orders.

    Distinct dealer counts come from the per-dealer rows of the order cube
    rather than COUNT(DISTINCT), which would expand every order row once per
    distinct aggregate.
    """
    per_dealer = cube.groupBy(*by, "dealer_id").agg(
        *[F.sum(c).alias(c) for c in
          ["orders", "pending", "dispatched", "delivered", "partial", "sales", "collection", "owed", "overdue",
           "bags", "owing_orders", "reminders"]]
    )
    return per_dealer.groupBy(*by).agg(
        F.sum("orders").alias("totalOrders"),
        F.sum("pending").alias("pendingOrders"),
        F.sum("dispatched").alias("dispatchedOrders"),
        F.sum("delivered").alias("deliveredOrders"),
        F.sum("partial").alias("partiallyDeliveredOrders"),
        F.sum("sales").alias("totalSales"),
        F.sum("collection").alias("totalCollection"),
        F.sum("owed").alias("outstanding"),
        F.sum("overdue").alias("overdueOutstanding"),
        F.count("dealer_id").alias("totalDealers"),
        F.sum("bags").alias("totalSaleBags"),
        F.count_if(F.col("dealer_id").isNotNull() & (F.col("owing_orders") > 0)).alias("overdueDealers"),
        F.sum("reminders").alias("reminderReady"),
    )


def dashboard_kpis(t: dict[str, DataFrame], as_of, cube: DataFrame | None = None) -> DataFrame:
    """The fourteen headline measures over all orders, as one row."""
    cube = cube if cube is not None else order_cube(t, as_of, with_dispatch=True)
    totals = kpi_totals(cube)
    o = t["dealer_orders"]
    payments = t["payments"].join(o.select(F.col("id").alias("_order_key")), F.col("order_id") == F.col("_order_key"), "left_semi")
    paid = payments.agg(F.sum("amount").alias("totalPayment"))
    return totals.crossJoin(paid).select(
        _zero("totalOrders", "bigint"),
        _zero("pendingOrders", "bigint"),
        _zero("dispatchedOrders", "bigint"),
        _zero("deliveredOrders", "bigint"),
        _zero("partiallyDeliveredOrders", "bigint"),
        _zero("totalSales", "decimal(20,2)"),
        _zero("totalCollection", "decimal(20,2)"),
        _zero("totalPayment", "decimal(20,2)"),
        _zero("outstanding", "decimal(20,2)"),
        _zero("overdueOutstanding", "decimal(20,2)"),
        _zero("totalDealers", "bigint"),
        _zero("totalSaleBags", "bigint"),
        _zero("overdueDealers", "bigint"),
        _zero("reminderReady", "bigint"),
    )


def master_counts(t: dict[str, DataFrame]) -> DataFrame:
    """Products, active or not, and dealers whose flag is Y or NULL."""
    products = t["products"].agg(F.count(F.lit(1)).alias("totalProducts"))
    dealers = t["dealers"].agg(
        F.count_if((F.col("active_flag") == "Y") | F.col("active_flag").isNull()).alias("totalActiveDealer")
    )
    return products.crossJoin(dealers).select(
        F.col("totalProducts").cast("bigint"), F.col("totalActiveDealer").cast("bigint")
    )


# -------------------------------------------------------------- receivables


def aging_sums(as_of) -> list[F.Column]:
    """Money owed, by days since the order date, and in total."""
    age = F.datediff(date_lit(as_of), F.to_date("order_date"))
    buckets = {"0_30": age <= 30, "31_60": (age > 30) & (age <= 60), "61_90": (age > 60) & (age <= 90), "90_plus": age > 90, "total": F.lit(True)}
    return [F.sum(F.when(when, F.col("outstanding")).otherwise(F.lit(Decimal("0.00")))).cast("decimal(20,2)").alias(name)
            for name, when in buckets.items()]


def recovery_aging(t: dict[str, DataFrame], as_of) -> DataFrame:
    """Each dealer's outstanding split by days since the order date into four buckets.

    Dealers stay apart even when they share a name; future-dated orders fall in
    the first bucket and due dates play no part.
    """
    per_dealer = t["dealer_orders"].where("outstanding > 0").groupBy("dealer_id").agg(*aging_sums(as_of))
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name", F.col("phone").alias("mobile"))
    return per_dealer.join(d, per_dealer.dealer_id == F.col("_dealer_key"), "inner").select(
        "dealer_id", "dealer_name", "mobile", "0_30", "31_60", "61_90", "90_plus", "total"
    )


def advance_balances(t: dict[str, DataFrame], legacy_fanout: bool = False) -> DataFrame:
    """Per dealer: advances received, the positive part set against orders, and what is left.

    Each advance counts once. ``legacy_fanout=True`` reproduces the older
    report, which counted an advance once per adjustment (at least once).
    """
    a = t["advance_payments"]
    adj = t["advance_payment_adjustments"]
    positive = adj.groupBy("advance_payment_id").agg(
        F.sum(F.when(F.col("adjusted_amount") > 0, F.col("adjusted_amount")).otherwise(F.lit(0))).alias("_pos"),
        F.count(F.lit(1)).alias("_adjustments"),
    )
    per_advance = a.join(positive, a.id == positive.advance_payment_id, "left")
    weight = F.greatest(F.coalesce(F.col("_adjustments"), F.lit(0)), F.lit(1)) if legacy_fanout else F.lit(1)
    totals = per_advance.groupBy("dealer_id").agg(
        F.sum(F.col("amount") * weight).cast("decimal(22,2)").alias("total_advance"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("decimal(22,2)").alias("total_adjusted"),
    )
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name")
    out = totals.withColumn(
        "available_balance", (F.col("total_advance") - F.col("total_adjusted")).cast("decimal(23,2)")
    ).where(F.col("available_balance") > 0)
    return out.join(d, out.dealer_id == F.col("_dealer_key"), "left").select(
        "dealer_id", "dealer_name", "total_advance", "total_adjusted", "available_balance"
    )


# ---------------------------------------------------------------- incentive


def _factor(rate_percent: int, deduction: Decimal) -> Decimal:
    """(1 - deduction) x rate / 100 as an exact decimal."""
    return (Decimal(1) - deduction) * Decimal(rate_percent) / Decimal(100)


def incentive_sheet(t: dict[str, DataFrame], rate: int = 2) -> DataFrame:
    """Commission per order day, dealer name, party type and rep after the party-type deduction."""
    rate = rules.incentive_rate(rate)
    o = t["dealer_orders"]
    day_dealer = o.groupBy(
        F.to_date("order_date").alias("incentive_date"), "dealer_id", "employee_id"
    ).agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_s"))
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "dealer_name", "party_type")
    grouped = (
        day_dealer.join(d, day_dealer.dealer_id == F.col("_dealer_key"), "left")
        .groupBy(
            "incentive_date",
            F.col("dealer_name").alias("party_name"),
            F.coalesce(F.col("party_type"), F.lit("PACS")).alias("party_type"),
            "employee_id",
        )
        .agg(F.sum("_n").cast("bigint").alias("total_orders"), F.sum("_s").cast("decimal(20,2)").alias("total_sales"))
    )
    non_pacs = F.col("party_type") == "NON_PACS"
    ded = F.when(non_pacs, F.lit(rules.NON_PACS_DEDUCTION)).otherwise(F.lit(rules.PACS_DEDUCTION))
    factor = F.when(non_pacs, F.lit(_factor(rate, rules.NON_PACS_DEDUCTION))).otherwise(
        F.lit(_factor(rate, rules.PACS_DEDUCTION))
    )
    e = t["employees"].select(
        F.col("id").alias("_emp_key"), F.col("emp_code"), F.col("name").alias("employee_name"), "designation", "zm_name"
    )
    sheet = grouped.withColumn("deducted_amount", F.round(F.col("total_sales") * ded, 2).cast("decimal(20,2)")).withColumn(
        "incentive", F.round(F.col("total_sales") * factor, 2).cast("decimal(20,2)")
    ).where(F.col("incentive") > 0)
    code = F.when(
        F.col("employee_id").isNotNull(),
        F.coalesce(F.col("emp_code"), F.concat(F.lit("Emp"), F.lpad(F.col("employee_id").cast("string"), 3, "0"))),
    )
    return sheet.join(e, sheet.employee_id == F.col("_emp_key"), "left").select(
        "incentive_date",
        "party_name",
        "party_type",
        "employee_id",
        code.alias("employee_code"),
        "employee_name",
        "designation",
        "zm_name",
        "total_orders",
        "total_sales",
        F.when(non_pacs, F.lit(Decimal("12.50"))).otherwise(F.lit(Decimal("22.50"))).cast("decimal(4,2)").alias(
            "deduction_percent"
        ),
        "deducted_amount",
        F.lit(rate).cast("int").alias("incentive_percent"),
        "incentive",
    )


# -------------------------------------------------------------------- top-k


def _ranked(df: DataFrame, order: list, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    """The first k rows in ``order`` with rank 1..k, of each group if ``by`` names some.

    ``orderBy().limit()`` plans as TakeOrderedAndProject (a per-task top-k
    merged on one task), so the window below only ever sees k rows. Within groups, Spark keeps k
    rows of each group per task before it shuffles them.
    """
    if by:
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        return df.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(t: dict[str, DataFrame], k: int = 10, cube: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Product names with the highest sales; same-name products merge."""
    cube = cube if cube is not None else order_cube(t)
    per_product = cube.groupBy(*by, "product_id").agg(F.sum("orders").alias("_n"), F.sum("sales").alias("_s"))
    p = t["products"].select(F.col("id").alias("_product_key"), F.col("name").alias("_name"))
    named = per_product.join(p, per_product.product_id == F.col("_product_key"), "left").withColumn(
        "product_name",
        F.coalesce(F.col("_name"), F.concat(F.lit("Product #"), F.col("product_id").cast("string"))),
    )
    agg = named.groupBy(*by, "product_name").agg(
        F.sum("_n").cast("bigint").alias("orders"), F.sum("_s").cast("decimal(20,2)").alias("sales")
    )
    return _ranked(agg, [F.col("sales").desc(), F.col("product_name").asc()], k, by).select(
        *by, "rank", "product_name", "orders", "sales"
    )


def _rep_names(t) -> DataFrame:
    return t["employees"].select(F.col("id").alias("_emp_key"), F.col("name").alias("_emp_name"), F.col("zm_name").alias("_zm"))


def top_reps(t: dict[str, DataFrame], k: int = 12, cube: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Rep names with the highest sales; orders without a known rep are 'Unassigned'."""
    cube = cube if cube is not None else order_cube(t)
    per_rep = cube.groupBy(*by, "employee_id").agg(
        F.sum("orders").alias("_n"), F.sum("sales").alias("_s"), F.sum("owed").alias("_o")
    )
    named = per_rep.join(_rep_names(t), per_rep.employee_id == F.col("_emp_key"), "left").withColumn(
        "rdm_name", F.coalesce(F.col("_emp_name"), F.lit("Unassigned"))
    )
    agg = named.groupBy(*by, "rdm_name").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.sum("_s").cast("decimal(20,2)").alias("sales"),
        F.sum("_o").cast("decimal(20,2)").alias("outstanding"),
    )
    order = [F.col("sales").desc(), F.col("orders").desc(), F.col("rdm_name").asc()]
    return _ranked(agg, order, k, by).select(*by, "rank", "rdm_name", "orders", "sales", "outstanding")


def top_overdue_dealers(
    t: dict[str, DataFrame], as_of, k: int = 10, cube: DataFrame | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Dealer names owing the most, with the part past its due date."""
    cube = cube if cube is not None else order_cube(t, as_of)
    per_dealer = cube.where(F.col("owing_orders") > 0).groupBy(*by, "dealer_id").agg(
        F.sum("owed_positive").alias("_due"), F.coalesce(F.sum("overdue"), F.lit(Decimal("0.00"))).alias("_over")
    )
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), F.col("dealer_name").alias("_name"))
    named = per_dealer.join(d, per_dealer.dealer_id == F.col("_dealer_key"), "left").withColumn(
        "dealer_name", F.coalesce(F.col("_name"), F.lit("Unknown Dealer"))
    )
    agg = named.groupBy(*by, "dealer_name").agg(
        F.sum("_due").cast("decimal(20,2)").alias("total_due"), F.sum("_over").cast("decimal(20,2)").alias("overdue_due")
    )
    return _ranked(agg, [F.col("total_due").desc(), F.col("dealer_name").asc()], k, by).select(
        *by, "rank", "dealer_name", "total_due", "overdue_due"
    )


def overdue_totals(t: dict[str, DataFrame], as_of, k: int = 10) -> DataFrame:
    """Due and overdue money over the top-k overdue dealer names only."""
    top = top_overdue_dealers(t, as_of, k)
    return top.agg(
        F.coalesce(F.sum("total_due"), F.lit(0)).cast("decimal(30,2)").alias("total_due"),
        F.coalesce(F.sum("overdue_due"), F.lit(0)).cast("decimal(30,2)").alias("overdue_due"),
    )


def _incentive_base(t, cube: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Per rep and dealer party type: the exact incentive at the dashboard's 2 %."""
    cube = cube if cube is not None else order_cube(t)
    per_pair = cube.groupBy(*by, "employee_id", "dealer_id").agg(F.sum("sales").alias("_s"))
    d = t["dealers"].select(F.col("id").alias("_dealer_key"), "party_type")
    factor = F.when(
        F.col("party_type") == "NON_PACS",
        F.lit((Decimal(1) - rules.NON_PACS_DEDUCTION) * rules.DASHBOARD_INCENTIVE_FRACTION),
    ).otherwise(F.lit((Decimal(1) - rules.PACS_DEDUCTION) * rules.DASHBOARD_INCENTIVE_FRACTION))
    with_type = per_pair.join(d, per_pair.dealer_id == F.col("_dealer_key"), "left")
    per_rep = with_type.groupBy(*by, "employee_id").agg(F.sum(F.col("_s") * factor).alias("_inc"))
    return per_rep.join(_rep_names(t), per_rep.employee_id == F.col("_emp_key"), "left")


def _top_incentive(base: DataFrame, name_col: str, k: int, by: tuple[str, ...] = ()) -> DataFrame:
    agg = base.groupBy(*by, name_col).agg(F.round(F.sum("_inc"), 2).cast("decimal(38,2)").alias("total_incentive"))
    agg = agg.where(F.col("total_incentive") > 0)
    return _ranked(agg, [F.col("total_incentive").desc(), F.col(name_col).asc()], k, by).select(
        *by, "rank", name_col, "total_incentive"
    )


def top_rep_incentives(t: dict[str, DataFrame], k: int = 10, cube: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Rep names with the largest incentive at the dashboard's fixed 2 %."""
    base = _incentive_base(t, cube, by).withColumn("rdm_name", F.coalesce(F.col("_emp_name"), F.lit("Unassigned")))
    return _top_incentive(base, "rdm_name", k, by)


def top_zone_incentives(t: dict[str, DataFrame], k: int = 10, cube: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Zone manager names with the largest incentive at the dashboard's fixed 2 %."""
    base = _incentive_base(t, cube, by).withColumn("zm_name", F.coalesce(F.col("_zm"), F.lit("Unassigned")))
    return _top_incentive(base, "zm_name", k, by)


# ------------------------------------------------------------- approximate


def approx_dashboard_counts(t: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per order month: exact orders and sales, HyperLogLog estimates of distinct dealers."""
    o = t["dealer_orders"]
    month = F.trunc(F.to_date("order_date"), "month")
    owing = F.when(F.col("outstanding") > 0, F.col("dealer_id"))
    return (
        o.groupBy(month.alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            F.sum("amount").cast("decimal(20,2)").alias("sales"),
            F.approx_count_distinct("dealer_id", rsd).cast("double").alias("dealers"),
            F.approx_count_distinct(owing, rsd).cast("double").alias("owing_dealers"),
        )
        .where(F.col("month").isNotNull())
    )


def approx_top_dealers(
    t: dict[str, DataFrame], share: float = 0.01, width: int = 16384, depth: int = 5
) -> DataFrame:
    """Dealers placing at least ``share`` of all orders, with estimated order counts.

    Candidates come from ``freqItems`` (no false negatives at the given
    support); their counts come from a count-min sketch built as a DataFrame of
    depth x width cells. Both are bounded by their parameters, not by the data,
    so the sketch can be broadcast. Estimates never undercount and exceed the
    true count by at most about e / width of all orders.
    """
    o = t["dealer_orders"].select("dealer_id").where(F.col("dealer_id").isNotNull())
    rows = F.array(*[F.lit(i) for i in range(depth)])

    def cell(i_col):
        return F.pmod(F.xxhash64(F.col("dealer_id"), i_col), F.lit(width))

    sketch = (
        o.select(F.explode(rows).alias("_row"), "dealer_id")
        .select("_row", cell(F.col("_row")).alias("_cell"))
        .groupBy("_row", "_cell")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    total = o.agg(F.count(F.lit(1)).alias("_total"))
    candidates = o.stat.freqItems(["dealer_id"], support=share * 0.9).select(
        F.explode("dealer_id_freqItems").alias("dealer_id")
    )
    probes = candidates.select("dealer_id", F.explode(rows).alias("_row")).select(
        "dealer_id", "_row", cell(F.col("_row")).alias("_cell")
    )
    est = (
        probes.join(F.broadcast(sketch), ["_row", "_cell"], "left")
        .groupBy("dealer_id")
        .agg(F.min(F.coalesce(F.col("_n"), F.lit(0))).cast("double").alias("est_orders"))
    )
    return (
        est.crossJoin(F.broadcast(total))
        .where(F.col("est_orders") >= F.lit(share) * F.col("_total"))
        .select(F.col("dealer_id").cast("bigint"), "est_orders")
    )
