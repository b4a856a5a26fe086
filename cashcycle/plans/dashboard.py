"""The sales dashboard as one document, and its headline figures as a printable sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashcycle.functions import text as X
from cashcycle.functions.checkpoints import materialize
from cashcycle.operators import reports


def _as_list(df: DataFrame, name: str) -> DataFrame:
    """A top-k list (k rows at most) folded into one array column, in rank order."""
    cols = [c for c in df.columns]
    return df.agg(F.sort_array(F.collect_list(F.struct(*cols))).alias(name))


def dashboard_kpi(t: dict[str, DataFrame], as_of, cube: DataFrame | None = None) -> DataFrame:
    """One row of headline figures: the fourteen measures, master counts and incentive totals.

    The incentive totals cover the top ten names only, as the dashboard shows them.
    """
    cube = cube if cube is not None else reports.order_cube(t, as_of, with_dispatch=True)
    kpis = reports.dashboard_kpis(t, as_of, cube)
    reps = reports.top_rep_incentives(t, cube=cube)
    zones = reports.top_zone_incentives(t, cube=cube)
    rep_total = reps.agg(F.coalesce(F.sum("total_incentive"), F.lit(0)).cast("decimal(38,2)").alias("totalRdmIncentive"))
    zone_total = zones.agg(F.coalesce(F.sum("total_incentive"), F.lit(0)).cast("decimal(38,2)").alias("totalZmIncentive"))
    return (
        kpis.crossJoin(reports.master_counts(t))
        .crossJoin(rep_total)
        .crossJoin(zone_total)
        .withColumn("totalInvoiceAmount", F.col("totalSales"))
    )


def dashboard(t: dict[str, DataFrame], as_of) -> DataFrame:
    """One row: ``kpi`` (headline measures and totals), the five top lists and the snapshot.

    The top lists hold at most k rows each, so folding them into arrays keeps
    the document bounded however large the tables grow. All parts roll up from
    one pre-aggregate of the orders, which is written once.
    """
    cube = materialize(reports.order_cube(t, as_of, with_dispatch=True))
    kpi = dashboard_kpi(t, as_of, cube)
    kpi_doc = kpi.select(
        F.struct(*kpi.columns).alias("kpi"),
        F.struct(
            F.col("totalSales").alias("sales"),
            F.col("totalSaleBags").alias("bags"),
            F.col("overdueDealers").alias("overdueDealers"),
            F.col("reminderReady").alias("reminderReady"),
        ).alias("outstandingSnapshot"),
    )
    return (
        kpi_doc.crossJoin(_as_list(reports.top_products(t, cube=cube), "topProducts"))
        .crossJoin(_as_list(reports.top_reps(t, cube=cube), "topReps"))
        .crossJoin(_as_list(reports.top_overdue_dealers(t, as_of, cube=cube), "topOverdueDealers"))
        .crossJoin(_as_list(reports.top_rep_incentives(t, cube=cube), "repIncentives"))
        .crossJoin(_as_list(reports.top_zone_incentives(t, cube=cube), "zoneIncentives"))
        .select("kpi", "topProducts", "topReps", "topOverdueDealers", "repIncentives", "zoneIncentives",
                "outstandingSnapshot")
    )


# Headline figures in the order the dashboard shows them: (label, kpi field, is money).
KPI_ROWS = [
    ("Total Orders", "totalOrders", False),
    ("Pending Orders", "pendingOrders", False),
    ("Dispatched Orders", "dispatchedOrders", False),
    ("Partially Delivered Orders", "partiallyDeliveredOrders", False),
    ("Delivered Orders", "deliveredOrders", False),
    ("Total Sales", "totalSales", True),
    ("Total Collection", "totalCollection", True),
    ("Outstanding", "outstanding", True),
    ("Overdue Outstanding", "overdueOutstanding", True),
    ("Total Dealers", "totalDealers", False),
    ("Total Products", "totalProducts", False),
    ("Total Active Dealer", "totalActiveDealer", False),
    ("Total Invoice Amount", "totalInvoiceAmount", True),
    ("Total RDM Incentive", "totalRdmIncentive", True),
    ("Total ZM Incentive", "totalZmIncentive", True),
    ("Total Payment", "totalPayment", True),
]


def kpi_sheet(t: dict[str, DataFrame], as_of) -> DataFrame:
    """The sixteen headline figures as (position, label, value) with Indian digit grouping."""
    doc = dashboard_kpi(t, as_of).select(F.struct("*").alias("kpi"))
    rows = []
    for pos, (label, field, is_money) in enumerate(KPI_ROWS, start=1):
        number = X.indian_number(F.col(f"kpi.{field}"))
        value = F.concat(F.lit("Rs "), number) if is_money else number
        rows.append(F.struct(F.lit(pos).alias("position"), F.lit(label).alias("label"), value.alias("value")))
    return doc.select(F.explode(F.array(*rows)).alias("_r")).select(
        F.col("_r.position").cast("int").alias("position"), "_r.label", "_r.value"
    )
