"""Runnable jobs: each reads the tables under a folder and returns one DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet`` for
each table, plus keyword parameters with the defaults a nightly run over the
current snapshot uses: reports are as of 2026-04-01 and change batches are
stamped 2026-05-01 00:00. Reports and registers take a ``period`` of order
dates (registers: of their own dates), ledgers also ``dealer_ids``.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashcycle.functions import batch
from cashcycle.functions.period import Period, filter_period, orders_in_period
from cashcycle.functions.numbering import number_rows
from cashcycle.operators import (
    advances,
    audits,
    credit,
    fulfilment,
    ledger,
    masters,
    order_changes,
    order_flow,
    outbox,
    queues,
    registers,
    reports,
    risk,
    settlement,
)
from cashcycle.plans import change_log
from cashcycle.plans import dashboard as dash
from cashcycle.plans import monthly, restated
from cashcycle.streaming import live
from cashcycle.sources import changes as C
from cashcycle.sources import legacy
from cashcycle.sources import tables as S

AS_OF = date(2026, 4, 1)
BATCH_NOW = datetime(2026, 5, 1, 0, 0, 0)
CLOCK_NOW = datetime(2026, 4, 1, 9, 30, 0)


def _t(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return S.load_tables(spark, root, names or S.schemas.BUSINESS_TABLES)


def _within(
    t: dict[str, DataFrame], period: Period | None = None, dealer_ids: list[int] | None = None,
    table: str = "dealer_orders", column: str = "order_date",
) -> dict[str, DataFrame]:
    """The tables with one of them limited to a period of ``column``, and orders to some dealers; both reach the scan."""
    rows = filter_period(t[table], column, period, dict(t[table].dtypes)[column] != "date")
    return t | {table: rows if dealer_ids is None else rows.where(F.col("dealer_id").isin(list(dealer_ids)))}


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return S.read_table(spark, root, "change_requests")


# ------------------------------------------------------------------ masters


def dealer_list_job(spark, root):
    return registers.dealer_list(_t(spark, root, "dealers"))


def product_list_job(spark, root):
    return registers.product_list(_t(spark, root, "products"))


def employee_list_job(spark, root):
    return registers.employee_list(_t(spark, root, "employees"))


def transport_list_job(spark, root):
    return registers.transport_list(_t(spark, root, "transport"))


# ---------------------------------------------------------------- registers


def order_register_job(spark, root, period: Period | None = None):
    return registers.order_register(_within(_t(spark, root, "dealer_orders", "dealers", "products", "employees"), period))


def payment_register_job(spark, root, period: Period | None = None):
    return registers.payment_register(_within(_t(spark, root, "payments", "dealer_orders", "dealers", "employees"), period, table="payments", column="date"))


def dispatch_register_job(spark, root, period: Period | None = None):
    return registers.dispatch_register(_within(_t(spark, root, "dispatch", "dealer_orders", "dealers", "products"), period, table="dispatch", column="dispatch_date"))


def delivery_register_job(spark, root, period: Period | None = None):
    return registers.delivery_register(_within(_t(spark, root, "delivery_proof", "dealer_orders", "dealers", "products"), period, table="delivery_proof", column="delivery_date"))


def advance_register_job(spark, root):
    return registers.advance_register(_t(spark, root, "advance_payments", "advance_payment_adjustments", "dealers"))


def advance_detail_job(spark, root):
    t = _t(spark, root, "advance_payments", "advance_payment_adjustments")
    return registers.advance_detail(t, registers.adjustment_targets(_requests(spark, root)))


def adjustment_history_job(spark, root, advance_ids: list[int] | None = None):
    t = _t(spark, root, "advance_payment_adjustments", "dealer_orders", "dealers", "payments")
    return registers.adjustment_history(t, advance_ids)


def search_advances_job(spark, root, text: str = "pacs", day=None):
    t = _t(spark, root, "advance_payments", "advance_payment_adjustments", "dealers")
    return registers.search_advances(t, text, day)


def resolve_dealer_tokens_job(spark, root):
    return registers.resolve_dealer_tokens(_requests(spark, root), S.read_table(spark, root, "dealers"))


def lookup_employees_job(spark, root):
    return registers.lookup_employees(_requests(spark, root), S.read_table(spark, root, "employees"))


def default_order_rates_job(spark, root):
    return registers.default_order_rates(_requests(spark, root), S.read_table(spark, root, "products"))


def orders_in_period_job(spark, root, period: Period = Period(month=3)):
    """Orders dated in a period (by default March of any year)."""
    return orders_in_period(S.read_table(spark, root, "dealer_orders"), period)


def numbered_order_register_job(spark, root):
    """Orders with their 1-based serial number in (order date, id) order."""
    o = S.read_table(spark, root, "dealer_orders").select("id", "order_date")
    return number_rows(o, ["order_date", "id"], name="serial_no")


# -------------------------------------------------------------------- queues


def pending_orders_job(spark, root, as_of=AS_OF, period: Period | None = None):
    return queues.pending_orders(_within(_t(spark, root, "dealer_orders", "dispatch", "dealers", "products"), period), as_of)


def pending_totals_job(spark, root, as_of=AS_OF, period: Period | None = None):
    return queues.pending_totals(_within(_t(spark, root, "dealer_orders", "dispatch", "dealers", "products"), period), as_of)


def dispatchable_orders_job(spark, root):
    return queues.dispatchable_orders(_t(spark, root, "dealer_orders", "dealers"))


def deliverable_orders_job(spark, root):
    return queues.deliverable_orders(_t(spark, root, "dealer_orders", "dealers"))


def payable_orders_job(spark, root):
    return queues.payable_orders(_t(spark, root, "dealer_orders", "delivery_proof", "payments", "dealers"))


# ------------------------------------------------------------------- reports


def dashboard_kpis_job(spark, root, as_of=AS_OF, period: Period | None = None):
    return reports.dashboard_kpis(_within(_t(spark, root, "dealer_orders", "dispatch", "payments"), period), as_of)


def master_counts_job(spark, root):
    return reports.master_counts(_t(spark, root, "products", "dealers"))


def recovery_aging_job(spark, root, as_of=AS_OF, period: Period | None = None):
    return reports.recovery_aging(_within(_t(spark, root, "dealer_orders", "dealers"), period), as_of)


def incentive_sheet_job(spark, root, rate: int = 2, period: Period | None = None):
    return reports.incentive_sheet(_within(_t(spark, root, "dealer_orders", "dealers", "employees"), period), rate)


def advance_balances_job(spark, root):
    return reports.advance_balances(_t(spark, root, "advance_payments", "advance_payment_adjustments", "dealers"))


def overdue_totals_job(spark, root, as_of=AS_OF, period: Period | None = None):
    return reports.overdue_totals(_within(_t(spark, root, "dealer_orders", "dealers"), period), as_of)


def top_products_job(spark, root, period: Period | None = None):
    return reports.top_products(_within(_t(spark, root, "dealer_orders", "products"), period))


def top_reps_job(spark, root, period: Period | None = None):
    return reports.top_reps(_within(_t(spark, root, "dealer_orders", "employees"), period))


def top_overdue_dealers_job(spark, root, as_of=AS_OF, period: Period | None = None):
    return reports.top_overdue_dealers(_within(_t(spark, root, "dealer_orders", "dealers"), period), as_of)


def top_rep_incentives_job(spark, root, period: Period | None = None):
    return reports.top_rep_incentives(_within(_t(spark, root, "dealer_orders", "employees", "dealers"), period))


def top_zone_incentives_job(spark, root, period: Period | None = None):
    return reports.top_zone_incentives(_within(_t(spark, root, "dealer_orders", "employees", "dealers"), period))


def approx_dashboard_counts_job(spark, root):
    return reports.approx_dashboard_counts(_t(spark, root, "dealer_orders"))


def approx_top_dealers_job(spark, root):
    return reports.approx_top_dealers(_t(spark, root, "dealer_orders"))


# -------------------------------------------------------------------- ledger


def ledger_entries_job(spark, root, period: Period | None = None, dealer_ids: list[int] | None = None):
    return ledger.ledger_entries(_within(_t(spark, root, "dealer_orders", "payments", "dealers", "products", "employees"), period, dealer_ids=dealer_ids))


def ledger_balance_job(spark, root, period: Period | None = None, dealer_ids: list[int] | None = None):
    return ledger.ledger_balance(_within(_t(spark, root, "dealer_orders", "payments"), dealer_ids=dealer_ids), period)


def ledger_statement_job(spark, root, period: Period = Period(month=3, year=2026), dealer_ids: list[int] | None = None):
    return ledger.ledger_statement(_within(_t(spark, root, "dealer_orders", "payments", "dealers"), dealer_ids=dealer_ids), period)


def statement_lines_job(spark, root, period: Period | None = None, dealer_ids: list[int] | None = None):
    return ledger.statement_lines(_within(_t(spark, root, "dealer_orders", "payments", "dealers", "products", "employees"), dealer_ids=dealer_ids), period)


def dealer_position_job(spark, root, as_of=AS_OF):
    t = _t(spark, root, "dealers", "dealer_orders", "payments", "advance_payments", "advance_payment_adjustments")
    return ledger.dealer_position(t, as_of)


# ------------------------------------------------------------------- sources


def load_snapshot_job(spark, root, out_root: str | None = None):
    """Verify and publish a typed snapshot of the ten tables; rows per table."""
    return S.load_snapshot(spark, root, _output_root(spark, out_root, "snapshots"))


def parse_change_requests_job(spark, root, out_root: str | None = None):
    """One typed record per request; invalid ones are also published to a quarantine with a reason."""
    parsed = batch.materialize(C.parse_change_requests(_requests(spark, root)))
    out = _output_root(spark, out_root, "requests")
    version = S.publish_tables(
        spark,
        {"requests": C.parsed_view(parsed), "quarantine": C.quarantine(parsed)},
        S.new_version_path(out, "parsed"),
    )
    return spark.read.parquet(S.table_path(version, "requests"))



def backfill_payments_job(spark, root, out_root: str | None = None):
    """Migrate the older payment table; with ``out_root`` also write it in the current layout."""
    migrated = legacy.backfill_payments(S.read_table(spark, root, "legacy_payments"))
    out = _output_root(spark, out_root, "migrations")
    version = S.publish_tables(spark, {"payments": migrated}, S.new_version_path(out, "payments"))
    return S.read_table(spark, version, "payments")


# ---------------------------------------------------------- change batches


def _output_root(spark, out_root: str | None, name: str) -> str:
    return out_root if out_root is not None else live.work_root(spark, name)


def _settled(spark, root, settle, tables, out_root: str | None, order_ids: list[int] | None):
    """Settle all orders or the named ones; publish the figures with the orders that take them up, and return them."""
    t = _t(spark, root, *tables)
    settled = batch.materialize(settle(t, order_ids=order_ids))
    orders = batch.of_orders(t, order_ids)["dealer_orders"]
    updated = batch.upserted(orders, settlement.with_state(orders, settled))
    tables, changes = {"settled": settled}, {}
    if order_ids is None:  # every order is written anyway, so readers need not merge it with the old table
        tables["dealer_orders"] = updated.frame()
    else:
        changes["dealer_orders"] = updated.changes()
    version = S.publish_tables(spark, tables, S.new_version_path(_output_root(spark, out_root, "settled"), settle.__name__), changes, root)
    return spark.read.parquet(S.table_path(version, "settled"))


def _sent(spark, messages: DataFrame, name: str, out_root: str | None):
    """Publish prepared messages as an outbox table, and return it."""
    version = S.publish_tables(spark, {"outbox": messages}, S.new_version_path(_output_root(spark, out_root, "outbox"), name))
    return spark.read.parquet(S.table_path(version, "outbox"))


def _batch(spark, root, fn, tables, *args, out_root: str | None = None):
    """Run one change batch over the snapshot and the intake log.

    The changed rows of the tables, the outcomes and the rejected requests are
    published together as one version under ``out_root`` (by default a folder
    under the session's checkpoint folder); the published outcomes are returned.
    """
    t = _t(spark, root, *tables)
    res = fn(t, _requests(spark, root), *args)
    version = batch.publish_batch(spark, res, root, _output_root(spark, out_root, "batches"), fn.__name__)
    return spark.read.parquet(S.table_path(version, "outcome"))


def ingest_dealers_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, masters.ingest_dealers, ["dealers"], now)


def ingest_products_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, masters.ingest_products, ["products"], now)


def ingest_employees_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, masters.ingest_employees, ["employees"], now)


def ingest_transport_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, masters.ingest_transport, ["transport"], now)


def delete_masters_job(spark, root):
    tables = ["dealers", "products", "employees", "transport", "dealer_orders", "advance_payments"]
    return _batch(spark, root, masters.delete_masters, tables)


def book_orders_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, order_changes.book_orders, ["dealer_orders", "dealers", "products", "employees"], now)


def replace_orders_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, order_changes.replace_orders, ["dealer_orders", "dealers", "products", "employees"], now)


def reprice_orders_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, order_changes.reprice_orders, ["dealer_orders", "payments"], now)


def delete_orders_job(spark, root):
    tables = ["dealer_orders", "payments", "dispatch", "delivery_proof", "advance_payment_adjustments"]
    return _batch(spark, root, order_changes.delete_orders, tables)


def post_dispatches_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, fulfilment.post_dispatches, ["dealer_orders", "dispatch"], now)


def amend_dispatches_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, fulfilment.amend_dispatches, ["dealer_orders", "dispatch"], now)


def void_dispatches_job(spark, root):
    return _batch(spark, root, fulfilment.void_dispatches, ["dealer_orders", "dispatch"])


def post_deliveries_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, fulfilment.post_deliveries, ["dealer_orders", "delivery_proof"], now)


def amend_deliveries_job(spark, root, now=BATCH_NOW):
    tables = ["dealer_orders", "delivery_proof", "dispatch"]
    return _batch(spark, root, fulfilment.amend_deliveries, tables, now)


def void_deliveries_job(spark, root):
    return _batch(spark, root, fulfilment.void_deliveries, ["dealer_orders", "delivery_proof", "dispatch"])


def settle_deliveries_job(spark, root, out_root: str | None = None, order_ids: list[int] | None = None):
    return _settled(spark, root, fulfilment.settle_deliveries, ["dealer_orders", "delivery_proof", "dispatch"], out_root, order_ids)


def post_payments_job(spark, root, now=BATCH_NOW):
    tables = ["dealer_orders", "delivery_proof", "payments"]
    return _batch(spark, root, settlement.post_payments, tables, now)


def settle_payments_job(spark, root, out_root: str | None = None, order_ids: list[int] | None = None):
    return _settled(spark, root, settlement.settle_payments, ["dealer_orders", "payments"], out_root, order_ids)


def replace_payments_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, settlement.replace_payments, ["dealer_orders", "payments"], now)


def correct_payments_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, settlement.correct_payments, ["dealer_orders", "payments"], now)


def void_payments_job(spark, root):
    tables = ["dealer_orders", "payments", "advance_payment_adjustments"]
    return _batch(spark, root, settlement.void_payments, tables)


def recompute_order_state_job(spark, root, out_root: str | None = None, order_ids: list[int] | None = None):
    tables = ["dealer_orders", "payments", "delivery_proof", "dispatch"]
    return _settled(spark, root, settlement.recompute_order_state, tables, out_root, order_ids)


def order_state_drift_job(spark, root):
    tables = ["dealer_orders", "payments", "delivery_proof", "dispatch"]
    return settlement.order_state_drift(_t(spark, root, *tables))


def post_advances_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, advances.post_advances, ["advance_payments", "dealers"], now)


def amend_advances_job(spark, root, now=BATCH_NOW):
    return _batch(spark, root, advances.amend_advances, ["advance_payments"], now)


def apply_advances_job(spark, root, now=BATCH_NOW):
    tables = ["advance_payments", "advance_payment_adjustments", "dealer_orders", "payments"]
    return _batch(spark, root, advances.apply_advances, tables, now)


def refused_adjustments_job(spark, root, now=BATCH_NOW):
    tables = ["advance_payments", "advance_payment_adjustments", "dealer_orders", "payments", "dealers"]
    return advances.refused_adjustments(_t(spark, root, *tables), _requests(spark, root), now)


def reverse_adjustments_job(spark, root):
    return _batch(spark, root, advances.reverse_adjustments, ["advance_payment_adjustments"])


def void_advances_job(spark, root):
    return _batch(spark, root, advances.void_advances, ["advance_payments", "advance_payment_adjustments"])


def advance_exceptions_job(spark, root):
    tables = ["advance_payments", "advance_payment_adjustments", "dealer_orders"]
    return advances.advance_exceptions(_t(spark, root, *tables))


# ------------------------------------------------------------------ audits


def check_constraints_job(spark, root):
    return audits.check_constraints(_t(spark, root))


def repeated_postings_job(spark, root):
    return audits.repeated_postings(_t(spark, root, "payments", "dispatch"))


def dealer_duplicate_clusters_job(spark, root):
    return audits.dealer_duplicate_clusters(_t(spark, root, "dealers"))


# ------------------------------------------------------------------ credit


def credit_limit_breaches_job(spark, root):
    return credit.credit_limit_breaches(_t(spark, root, "dealer_orders", "payments", "dealers"))


def allocate_advances_job(spark, root):
    return credit.allocate_advances(_t(spark, root, "advance_payments", "advance_payment_adjustments", "dealer_orders"))


def cash_cycle_times_job(spark, root):
    return credit.cash_cycle_times(_t(spark, root, "dealer_orders", "dispatch", "delivery_proof", "payments", "employees"))


# ------------------------------------------------------------------ outbox


def overdue_days_job(spark, root, now=CLOCK_NOW):
    return outbox.overdue_days(_t(spark, root, "dealer_orders"), now)


def classify_proofs_job(spark, root, base_url: str = "https://backoffice.example.test"):
    return outbox.classify_proofs(_t(spark, root, "delivery_proof"), base_url)


def notification_outbox_job(spark, root, out_root: str | None = None):
    tables = ["dealer_orders", "dispatch", "delivery_proof", "payments", "dealers", "products", "employees"]
    return _sent(spark, outbox.notification_outbox(_t(spark, root, *tables)), "notifications", out_root)


def reminder_outbox_job(spark, root, as_of=AS_OF, tone: str = "gentle", period: Period | None = None, out_root: str | None = None):
    return _sent(spark, outbox.reminder_outbox(_within(_t(spark, root, "dealer_orders", "dealers"), period), as_of, tone), "reminders", out_root)


def dashboard_job(spark, root, as_of=AS_OF, period: Period | None = None):
    tables = ["dealer_orders", "dispatch", "payments", "dealers", "products", "employees"]
    return dash.dashboard(_within(_t(spark, root, *tables), period), as_of)


def monthly_reports_job(spark, root, as_of=AS_OF):
    tables = ["dealer_orders", "dispatch", "delivery_proof", "payments", "dealers", "products", "employees"]
    return monthly.monthly_reports(_t(spark, root, *tables), as_of)


def kpi_sheet_job(spark, root, as_of=AS_OF, period: Period | None = None):
    tables = ["dealer_orders", "dispatch", "payments", "dealers", "products", "employees"]
    return dash.kpi_sheet(_within(_t(spark, root, *tables), period), as_of)


# ------------------------------------------------------ whole log, streams


def apply_change_log_job(spark, root, now=BATCH_NOW, out_root: str | None = None):
    """Apply the whole intake log; return outcome counts per kind.

    The changes of all tables and the rejected requests are published with them as one version.
    """
    return _batch(spark, root, change_log.apply_change_log, S.schemas.BUSINESS_TABLES, now, out_root=out_root)


def restate_ledgers_job(spark, root, now=BATCH_NOW, out_root: str | None = None):
    """Apply the ledger page's corrections together; the whole ledgers of the dealers that they reach."""
    return _batch(spark, root, restated.restate_ledgers, ["dealer_orders", "payments"], now, out_root=out_root)


def _fresh_work(spark, name: str) -> str:
    return live.work_root(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def live_order_state_job(spark, root, now=BATCH_NOW):
    """Stream the intake log into per-order state; the state after the whole log."""
    work = _fresh_work(spark, "live_order_state")
    return live.live_order_state(spark, root, root, work, now, glob="change_requests.parquet")


def apply_change_stream_job(spark, root, now=BATCH_NOW):
    """Stream the intake log into published table versions; rows per table of the last one."""
    work = _fresh_work(spark, "apply_change_stream")
    return live.apply_change_stream(spark, root, root, work, now, glob="change_requests.parquet")


def live_reports_job(spark, root, now=BATCH_NOW, as_of=AS_OF):
    """Stream the intake log; each version also refreshes the dashboard, pending queue and registers."""
    work = _fresh_work(spark, "live_reports")
    return live.apply_change_stream(
        spark, root, root, work, now, glob="change_requests.parquet", reports_too=True, as_of=as_of
    )


def order_flow_job(spark, root, now=BATCH_NOW):
    return order_flow.live_order_state(_t(spark, root), _requests(spark, root), now)


def late_payment_risk_job(spark, root, as_of=AS_OF):
    t = _t(spark, root, "dealer_orders", "payments", "dealers")
    return risk.late_payment_risk(t, as_of)
