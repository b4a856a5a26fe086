"""The screens' figures for every calendar month, computed together rather than month by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashcycle.functions.checkpoints import materialize
from cashcycle.operators import queues, registers, reports

_BY = ("_month",)
_AGES = ["0_30", "31_60", "61_90", "90_plus", "total"]


def _month(column: str) -> Column:
    return F.trunc(F.to_date(column), "month").alias("_month")


def _figures(report: str, monthly: DataFrame, names: list[str]) -> DataFrame:
    """One row per month and figure of a frame with one row per month."""
    pairs = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).cast("decimal(38,2)").alias("value")) for name in names])
    return monthly.select("_month", F.lit(report).alias("report"), F.inline(pairs))


def monthly_reports(t: dict[str, DataFrame], as_of) -> DataFrame:
    """(year, month, report, name, value) for every month in which an order, payment, dispatch or delivery is dated.

    Reports cover the orders placed in the month, with all their dispatches
    and payments; the three registers count their own rows dated in it.
    Figures of a report without rows are 0, and an empty top list has no row.
    """
    orders = t["dealer_orders"].withColumn("_month", F.trunc(F.to_date("order_date"), "month"))
    cube = materialize(reports.order_cube(t | {"dealer_orders": orders}, as_of, with_dispatch=True, by=_BY))
    paid = t["payments"].join(orders.select(F.col("id").alias("_order"), "_month"), F.col("order_id") == F.col("_order")).groupBy("_month").agg(
        F.sum("amount").alias("totalPayment"))
    totals = reports.kpi_totals(cube, _BY)
    kpis = totals.join(paid, "_month", "left")
    pending = queues.pending_orders(t, as_of).groupBy(_month("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), *[F.sum(c).alias(c) for c in ("ordered_qty", "pending_qty", "outstanding")])
    known = t["dealers"].select(F.col("id").alias("_dealer"))
    aging = orders.where("outstanding > 0").join(known, F.col("dealer_id") == F.col("_dealer"), "left_semi").groupBy("_month").agg(
        *reports.aging_sums(as_of))
    incentives = reports.incentive_sheet(t).groupBy(_month("incentive_date")).agg(
        *[F.sum(c).alias(c) for c in ("total_orders", "total_sales", "incentive")])
    figures = {
        "dashboard_kpis": (kpis, [c for c in kpis.columns if c != "_month"]),
        "pending_totals": (pending, ["orders", "ordered_qty", "pending_qty", "outstanding"]),
        "recovery_aging": (aging, _AGES),
        "incentive_sheet": (incentives, ["total_orders", "total_sales", "incentive"]),
    }
    dated = {
        "payment_register": (registers.payment_register, "payments", "date"),
        "dispatch_register": (registers.dispatch_register, "dispatch", "dispatch_date"),
        "delivery_register": (registers.delivery_register, "delivery_proof", "delivery_date"),
    }
    for report, (register, _, date) in dated.items():
        figures[report] = register(t).groupBy(_month(date)).agg(F.count(F.lit(1)).alias("rows")), ["rows"]

    months = reduce(DataFrame.unionByName, [
        cube.select("_month").distinct(), *[t[table].select(_month(date)).distinct() for _, table, date in dated.values()],
    ]).where("_month IS NOT NULL").distinct()
    every = F.array(*[F.struct(F.lit(report).alias("report"), F.lit(name).alias("name")) for report, (_, names) in figures.items() for name in names])
    found = reduce(DataFrame.unionByName, [_figures(report, *figure) for report, figure in figures.items()])
    filled = months.select("_month", F.inline(every)).join(found, ["_month", "report", "name"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0)))

    tops = {
        "top_products": (reports.top_products(t, cube=cube, by=_BY), "product_name", "sales"),
        "top_reps": (reports.top_reps(t, cube=cube, by=_BY), "rdm_name", "sales"),
        "top_overdue_dealers": (reports.top_overdue_dealers(t, as_of, cube=cube, by=_BY), "dealer_name", "total_due"),
        "top_rep_incentives": (reports.top_rep_incentives(t, cube=cube, by=_BY), "rdm_name", "total_incentive"),
        "top_zone_incentives": (reports.top_zone_incentives(t, cube=cube, by=_BY), "zm_name", "total_incentive"),
    }
    lists = [top.where("_month IS NOT NULL").select("_month", F.lit(report).alias("report"), F.col(name).alias("name"), F.col(value).alias("value"))
             for report, (top, name, value) in tops.items()]
    return reduce(DataFrame.unionByName, [filled, *lists]).select(
        F.year("_month").alias("year"), F.month("_month").alias("month"), "report", "name", F.col("value").cast("decimal(38,2)").alias("value"))
