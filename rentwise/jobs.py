"""Jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` holds the source tables as Parquet (``rent_orders.parquet``
and so on).  Jobs that publish tables write them to a fresh warehouse under
the session's ``rentwise.warehouse.dir`` (see ``rentwise.session``) unless a
``warehouse`` is passed, and return what they published, read back from
storage.  Parameters default to the shop's run date and window lengths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise import DEFAULT_AS_OF, pipeline
from rentwise.functions.dates import date_lit
from rentwise.operators.partitioning import partitions_for
from rentwise.plans import (
    analytics, animals, approx, budget, history, markov, marts, maturing, models, monitoring, patterns, quality, revenue, staging,
    uplift, views,
)
from rentwise.session import warehouse_dir
from rentwise.sources.tables import REVENUE, REVENUE_HISTORY, SCHEMAS, SourceTables, table_path
from rentwise.sources.warehouse import Warehouse
from rentwise.streaming import bursts
from rentwise.streaming import jobs as streams
from rentwise.streaming import revenue as revenue_stream


def fresh_warehouse(spark: SparkSession) -> Warehouse:
    """A new, empty warehouse under the configured root."""
    return Warehouse(spark, f"{warehouse_dir(spark)}/wh-{uuid.uuid4().hex}")


def revenue_fact(spark: SparkSession, source_dir: str, where: Column | None = None) -> DataFrame:
    """The revenue fact computed from the staged tables (not stored), or its rows of some orders."""
    src = SourceTables(spark, source_dir)
    orders, lines = src.staged_orders, src.staged_lines
    return revenue.revenue_fact(orders, lines, where=where, partitions=partitions_for(orders, lines))


def analysis_fact(spark: SparkSession, source_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The revenue fact without ``row_id``, for analyses that never show it (skips the numbering pass)."""
    src = SourceTables(spark, source_dir)
    orders, lines = src.staged_orders, src.staged_lines
    return revenue.revenue_fact(orders, lines, keep=keep, row_ids=False, partitions=partitions_for(orders, lines))


# -- revenue fact and its cuts ---------------------------------------------

def refresh_revenue(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the revenue fact from staging and replace the stored fact in full."""
    wh = warehouse or fresh_warehouse(spark)
    base = wh.manifest()
    path = wh.write_snapshot(revenue_fact(spark, source_dir), "revenue_fact")
    wh.publish(base, {"revenue_fact": [path]})
    return wh.read_parts([path], REVENUE)


def active_revenue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Pending rows of the 21-day hot window plus accepted rows of history (all finalised rows)."""
    return revenue.valid_rows(revenue_fact(spark, source_dir, where=revenue.is_active(as_of)))


def mart_category_share(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each category's share of a calendar month's distinct orders and revenue."""
    src = SourceTables(spark, source_dir)
    active = revenue.active_revenue_from_fact(analysis_fact(spark, source_dir), as_of)
    return marts.category_share(active, src.category)


def mart_category_share_by_year(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each category's share of a month's distinct orders and revenue, with the years kept apart."""
    active = revenue.active_revenue_from_fact(analysis_fact(spark, source_dir), as_of)
    return marts.category_share(active, SourceTables(spark, source_dir).category, by_year=True)


def mart_cohort(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue by acquisition date and channel, current channel and age, stacked with ad spend."""
    src = SourceTables(spark, source_dir)
    return marts.cohort(revenue.active_revenue_from_fact(analysis_fact(spark, source_dir), as_of), src.ad_costs)


def mart_rolling_metrics(
    spark: SparkSession, source_dir: str, start: str = marts.ROLLING_START, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Dense daily channel series with running totals and five-row trailing means."""
    src = SourceTables(spark, source_dir)
    fact = analysis_fact(spark, source_dir)
    channels = revenue.finalised_rows(fact).select("last_source")
    active = revenue.active_revenue_from_fact(fact, as_of)
    return marts.rolling_metrics(spark, active, channels, src.ad_costs, start, as_of)


def day_channel_revenue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily distinct orders and rounded revenue per last-touch channel over active revenue."""
    return marts.day_channel_revenue(revenue.active_revenue_from_fact(analysis_fact(spark, source_dir), as_of))


def user_acquisition(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each customer's cohort date, acquiring order and channel within active revenue."""
    return marts.user_acquisition(revenue.active_revenue_from_fact(analysis_fact(spark, source_dir), as_of))


def category_share_flagship(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category share, ordered by month and category name."""
    return mart_category_share(spark, source_dir).orderBy("order_month", "category_name")



# -- state kept in a warehouse ----------------------------------------------

def _parts(wh: Warehouse, manifest: dict, name: str, source_dir: str) -> list[str]:
    """Current parts of a warehouse table; a table not yet written starts as the source table."""
    return manifest["tables"].get(name) or [table_path(source_dir, name)]


def _state(wh: Warehouse, manifest: dict, name: str, source_dir: str) -> DataFrame:
    """Current content of a warehouse table as a DataFrame."""
    return wh.read_parts(_parts(wh, manifest, name, source_dir), SCHEMAS[name])


def _report(label: str, summary: DataFrame) -> str:
    """Print a one-row JSON report (the only value brought to the driver) and return it."""
    text = summary.first()[0]
    print(f"{label}: {text}")
    return text


# -- staging loads ------------------------------------------------------------

def load_stage_orders(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append unstaged source orders with CRM terms to staged_orders; quarantine orders lacking terms."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    staged = _state(wh, base, "staged_orders", source_dir)
    watermark = staging.low_watermark(src.rent_orders, staged)
    _report("low watermark", watermark.select(F.to_json(F.struct("low_watermark"))))
    candidates = staging.order_candidates(src.rent_orders, src.crm_rent, staged).cache()
    try:
        appended = wh.write_snapshot(staging.accepted_candidates(candidates, staging.STAGED_ORDER_COLUMNS), "staged_orders")
        held = wh.write_snapshot(staging.held_back(candidates), "quarantine_orders")
    finally:
        candidates.unpersist()
    wh.publish(base, {
        "staged_orders": _parts(wh, base, "staged_orders", source_dir) + [appended],
        "quarantine_orders": [held],
    })
    return wh.read_parts([appended], SCHEMAS["staged_orders"])


def load_stage_lines(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Append unstaged order lines with load-time catalogue values; quarantine unknown or over-long items."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    staged = _state(wh, base, "staged_lines", source_dir)
    candidates = staging.line_candidates(src.order_lines, src.rental_items, staged).cache()
    try:
        appended = wh.write_snapshot(staging.accepted_candidates(candidates, staging.STAGED_LINE_COLUMNS), "staged_lines")
        held = wh.write_snapshot(staging.held_back(candidates), "quarantine_lines")
    finally:
        candidates.unpersist()
    wh.publish(base, {
        "staged_lines": _parts(wh, base, "staged_lines", source_dir) + [appended],
        "quarantine_lines": [held],
    })
    return wh.read_parts([appended], SCHEMAS["staged_lines"])


def sync_status(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = staging.STATUS_WINDOW_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Copy source statuses onto staged orders inside the status window; write a new staged snapshot."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    staged = _state(wh, base, "staged_orders", source_dir)
    checked = staged.where(F.col("order_date") >= F.date_sub(date_lit(as_of), days))
    _report("status sync", staging.date_range_report(checked))
    parts = pipeline.update_staged_orders(
        wh, _parts(wh, base, "staged_orders", source_dir), checked, lambda old: staging.sync_status(old, src.rent_orders, as_of, days)
    )
    wh.publish(base, {"staged_orders": parts})
    return wh.read_parts(parts, SCHEMAS["staged_orders"])


def resolve_pending(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Finalise stale pending orders from the decision feed; write the new orders snapshot."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    orders = _state(wh, base, "rent_orders", source_dir)
    path = wh.write_snapshot(staging.resolve_pending(orders, src.status_decisions, as_of), "rent_orders")
    written = wh.read_parts([path])
    _report("resolved", staging.date_range_report(written.where("resolved")))
    wh.publish(base, {"rent_orders": [path]})
    return written.select(*staging.ORDER_COLUMNS)


def status_run_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """JSON report of the order-date range a status job resolves: stale pending orders."""
    orders = SourceTables(spark, source_dir).rent_orders
    return staging.date_range_report(orders.where(staging.stale_pending(orders, as_of)))


def merge_status_changes(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert the whole decision feed into the orders table and write the merged table."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    orders = _state(wh, base, "rent_orders", source_dir)
    path = wh.write_snapshot(staging.merge_status_changes(orders, src.status_decisions), "rent_orders")
    wh.publish(base, {"rent_orders": [path]})
    return wh.read_parts([path], SCHEMAS["rent_orders"])


def order_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status intervals of every order: pending from entry, then one per decision."""
    src = SourceTables(spark, source_dir)
    return staging.order_status_history(src.rent_orders, src.status_decisions)


def time_to_decision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours from entry to first decision, per entry month and deciding desk."""
    src = SourceTables(spark, source_dir)
    return staging.time_to_decision(src.rent_orders, src.status_decisions)


def decision_wait_survival(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each month's orders still undecided after so many hours, undecided orders included."""
    src = SourceTables(spark, source_dir)
    return staging.decision_survival(src.rent_orders, src.status_decisions, as_of)


def number_new_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unstaged order lines numbered gap-free after the highest staged line id."""
    src = SourceTables(spark, source_dir)
    return staging.number_new_lines(src.order_lines, src.staged_lines)


def dedupe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (order, item): the first line id and how many lines repeat it."""
    return staging.dedupe_order_lines(SourceTables(spark, source_dir).order_lines)


def next_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Highest order, customer and line ids in use, from which new rows are numbered."""
    src = SourceTables(spark, source_dir)
    return staging.next_ids(src.rent_orders, src.order_lines)


def returning_customer_pool(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = staging.RETURNING_POOL_DAYS
) -> DataFrame:
    """Customers with an order more than ``days`` days before the run date."""
    return staging.returning_customer_pool(SourceTables(spark, source_dir).rent_orders, as_of, days)


# -- warehouse loads ----------------------------------------------------------

def load_hot_window(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = revenue.HOT_WINDOW_DAYS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replace the hot table with valid fact rows of the last ``days`` days; quarantine held-back rows."""
    wh = warehouse or fresh_warehouse(spark)
    base = wh.manifest()
    recent = revenue_fact(spark, source_dir, where=F.col("order_date") > F.date_sub(date_lit(as_of), days))
    hot = wh.write_snapshot(revenue.valid_rows(recent), "revenue_hot")
    held = wh.write_snapshot(revenue.held_back_rows(recent), "quarantine_revenue")
    wh.publish(base, {"revenue_hot": [hot], "quarantine_revenue": [held]})
    return wh.read_parts([hot], REVENUE)


def backfill_history(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Seed the revenue history with every finalised fact row, stored sorted by (order_id, item_id)."""
    wh = warehouse or fresh_warehouse(spark)
    base = wh.manifest()
    path = wh.write_snapshot(revenue.finalised_rows(revenue_fact(spark, source_dir)), "revenue_history", ["order_id", "item_id"])
    wh.publish(base, {"revenue_history": [path]})
    return wh.read_parts([path], REVENUE)


def promote_finalised(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append non-pending hot rows whose (order_id, item_id) is not yet in history."""
    wh = warehouse or fresh_warehouse(spark)
    base = wh.manifest()
    is_old = F.col("order_date") <= F.date_sub(date_lit(as_of), revenue.HOT_WINDOW_DAYS)
    parts = base["tables"].get("revenue_history")
    if parts is None:
        seed = revenue.finalised_rows(revenue_fact(spark, source_dir, where=is_old & (F.col("status") != "pending")))
        parts = pipeline.write_history(wh, seed)
    hot = revenue.valid_rows(revenue_fact(spark, source_dir, where=~is_old))
    found = revenue.new_finalised(hot, wh.read_parts(parts, REVENUE), as_of)
    new = wh.read_parts([wh.write_snapshot(found, "promoted_rows")], REVENUE)
    wh.publish(base, {"revenue_history": pipeline.add_to_history(wh, parts, new)})
    return new


def load_costs(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Replace warehouse costs with every staged cost row, stored sorted by cost_date."""
    wh = warehouse or fresh_warehouse(spark)
    base = wh.manifest()
    path = wh.write_snapshot(SourceTables(spark, source_dir).ad_costs, "costs", ["cost_date"])
    wh.publish(base, {"costs": [path]})
    return wh.read_parts([path], SCHEMAS["ad_costs"])


def load_dimensions(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Copy category unchanged and the countries whose population fits unsigned 32 bits; quarantine the rest."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    fits = F.col("population").between(0, quality.UINT32_MAX)
    rejected = src.country.where(~fits).select("id", F.array(F.lit("population_out_of_range")).alias("reasons"))
    category_path = wh.write_snapshot(src.category, "category")
    country_path = wh.write_snapshot(src.country.where(fits), "country")
    rejected_path = wh.write_snapshot(rejected, "quarantine_country")
    wh.publish(base, {"category": [category_path], "country": [country_path], "quarantine_country": [rejected_path]})
    return wh.read_parts([country_path], SCHEMAS["country"])


# -- data quality -------------------------------------------------------------

def dq_missing_dates(spark: SparkSession, source_dir: str, after: str = quality.MISSING_DATES_AFTER) -> DataFrame:
    """Days without orders between the first and last order after ``after``; printed, never failing."""
    missing = quality.missing_dates(SourceTables(spark, source_dir).rent_orders, after)
    dates = [r[0].isoformat() for r in missing.orderBy("missing_date").collect()]
    print(f"missing order dates after {after}: {len(dates)}" + (f" -> {', '.join(dates)}" if dates else ""))
    return missing


def dq_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys across the source tables."""
    src = SourceTables(spark, source_dir)
    return quality.key_violations(
        src.rent_orders, src.crm_rent, src.order_lines, src.rental_items, src.category, src.country,
        src.ad_costs, src.status_decisions,
    )


def dq_columns(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Split load candidates into valid rows, stored per source table, and rejected ones, stored in quarantine."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    checked = quality.column_checks(src.rent_orders, src.crm_rent, src.order_lines, src.rental_items, src.country)
    tables = {f"checked_{name}": [wh.write_snapshot(quality.valid(rows), f"checked_{name}")] for name, rows in checked.items()}
    tables["quarantine_columns"] = [wh.write_snapshot(quality.rejected(checked), "quarantine_columns")]
    wh.publish(base, tables)
    return wh.read_parts(tables["quarantine_columns"])


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that no order line references."""
    src = SourceTables(spark, source_dir)
    return quality.orders_without_lines(src.rent_orders, src.order_lines)


def orders_without_crm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that have no CRM rental-terms record, with their order date."""
    src = SourceTables(spark, source_dir)
    return quality.orders_without_crm(src.rent_orders, src.crm_rent)


def dq_cost_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day and channel pairs held by several cost rows (they repeat revenue in the rolling mart)."""
    return quality.cost_duplicates(SourceTables(spark, source_dir).ad_costs)


def dq_stale_pending(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Orders still pending after leaving the hot window; they never reach a mart."""
    return quality.stale_pending(SourceTables(spark, source_dir).rent_orders, as_of)


def dq_reconcile_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source orders and order lines missing from staging."""
    src = SourceTables(spark, source_dir)
    return quality.reconcile_stage(src.rent_orders, src.order_lines, src.staged_orders, src.staged_lines)


def dq_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged lines whose load-time daily price differs from the current catalogue price."""
    src = SourceTables(spark, source_dir)
    return quality.price_drift(src.staged_lines, src.rental_items)


def dq_rent_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM rental terms inconsistent with themselves or with their order."""
    src = SourceTables(spark, source_dir)
    return quality.rent_term_faults(src.crm_rent, src.rent_orders)


def dq_decision_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, the decision feed's delivery faults: repeats, odd status text, conflicts, unknown orders."""
    src = SourceTables(spark, source_dir)
    return quality.decision_feed_faults(src.status_decisions, src.rent_orders)


# -- analyses -----------------------------------------------------------------

def attribute_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priority-tier first- and last-touch channel and touch count of every source order."""
    return analytics.attribute_orders(SourceTables(spark, source_dir).rent_orders)


def explode_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per marketing touch of every order, with its position in the path."""
    return analytics.explode_touches(SourceTables(spark, source_dir).rent_orders)


def acceptance_rate_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly share of decided orders accepted, per last-touch channel."""
    return analytics.acceptance_rate_by_channel(SourceTables(spark, source_dir).rent_orders)


def channel_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of consecutive touch pairs across all order paths."""
    return analytics.channel_transitions(SourceTables(spark, source_dir).rent_orders)


def channel_roi_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly accepted revenue by last touch against each spend channel's costs and visits."""
    return analytics.channel_roi_monthly(spark, analysis_fact(spark, source_dir), SourceTables(spark, source_dir).ad_costs)


def cohort_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by month of first accepted order and months since: returners and spend."""
    return analytics.cohort_retention_matrix(analysis_fact(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last order, counts by outcome and accepted net revenue."""
    src = SourceTables(spark, source_dir)
    return analytics.customer_lifetime_value(src.rent_orders, analysis_fact(spark, source_dir))


def promo_effectiveness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promo code: orders, acceptance, gross and net revenue and the discount given."""
    return analytics.promo_effectiveness(analysis_fact(spark, source_dir))


def category_country_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted revenue and rented days by animal category and country of origin."""
    src = SourceTables(spark, source_dir)
    fact = analysis_fact(spark, source_dir, keep=("rent_days",))
    return analytics.category_country_revenue(fact, src.category, src.country)


def rental_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rental lengths and mean lead times per animal category for accepted orders."""
    src = SourceTables(spark, source_dir)
    return analytics.rental_duration_profile(src.staged_orders, src.staged_lines)


def item_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per catalogue item and day, how many accepted rentals have the animal out."""
    src = SourceTables(spark, source_dir)
    return analytics.item_occupancy(src.staged_orders, src.staged_lines)


def path_length_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order outcomes and accepted revenue by number of touches."""
    src = SourceTables(spark, source_dir)
    return analytics.path_length_performance(src.rent_orders, analysis_fact(spark, source_dir))


def linear_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted revenue credited equally to every touch of the order's path, per channel."""
    return analytics.linear_attribution(analysis_fact(spark, source_dir))


def top_items_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten items with the most accepted net revenue in each month."""
    return analytics.top_items_by_month(analysis_fact(spark, source_dir))


def repeat_purchase_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days between each customer's consecutive orders."""
    return analytics.repeat_purchase_gap(SourceTables(spark, source_dir).rent_orders)


def new_vs_returning_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily orders split between first-time and returning customers."""
    return analytics.new_vs_returning_daily(SourceTables(spark, source_dir).rent_orders)


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted revenue with subtotals over year, month, category and last-touch channel."""
    return analytics.revenue_rollup(analysis_fact(spark, source_dir))


# -- promoted history against its orders -------------------------------------

def dq_history_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted history rows whose order's status or revenue has changed since."""
    src = SourceTables(spark, source_dir)
    return history.history_drift(src.revenue_history, src.rent_orders, analysis_fact(spark, source_dir))


def dq_unusual_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a channel's orders, revenue, visits or ad costs break from their usual course."""
    src = SourceTables(spark, source_dir)
    return monitoring.unusual_days(monitoring.daily_series(src.rent_orders, analysis_fact(spark, source_dir), src.ad_costs))


def restate_history(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, warehouse: Warehouse | None = None
) -> DataFrame:
    """Correct the promoted history and store it: update changed rows, add missing ones, merge repeats."""
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    base = wh.manifest()
    promoted = wh.table("promoted_history", REVENUE_HISTORY, base)
    if promoted is None:
        promoted = src.revenue_history
    found = history.history_changes(promoted, src.rent_orders, analysis_fact(spark, source_dir))
    changes = wh.read_parts([wh.write_snapshot(found, "history_changes")])
    path = wh.write_snapshot(history.corrected_history(promoted, changes, as_of), "promoted_history", ["order_id", "item_id"])
    wh.publish(base, {"promoted_history": [path]})
    return changes.drop("id", "promoted_on")


def trace_orders(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whether each source order reaches the marts, or the first step that lost it."""
    src = SourceTables(spark, source_dir)
    fact = analysis_fact(spark, source_dir)
    return history.trace_orders(src.rent_orders, src.crm_rent, fact, revenue.active_revenue_from_fact(fact, as_of))


# -- the daily update ---------------------------------------------------------

# The default replay covers one whole hot window.
REPLAY_FIRST = "2025-06-10"


def daily_increment(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, warehouse: Warehouse | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """One day's whole warehouse update; staging starts from the staged tables in ``source_dir``.

    Returns the active revenue it publishes.  ``stop_after`` ends the run
    after the named step without publishing (progress is kept).
    """
    wh = warehouse or fresh_warehouse(spark)
    return pipeline.daily_increment(spark, wh, pipeline.Sources.from_dir(spark, source_dir), as_of, source_dir, stop_after)


def resume_daily_run(spark: SparkSession, source_dir: str, warehouse: Warehouse, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Finish a stopped daily run from its stored progress; the result equals one uninterrupted run."""
    return pipeline.daily_increment(spark, warehouse, pipeline.Sources.from_dir(spark, source_dir), as_of, source_dir)


def resume_after_stop(spark: SparkSession, source_dir: str, stop_after: str = "refresh_revenue") -> DataFrame:
    """Stop a daily run after the named step, then finish it from its stored progress."""
    wh = fresh_warehouse(spark)
    try:
        daily_increment(spark, source_dir, warehouse=wh, stop_after=stop_after)
    except pipeline.StopAfter:
        pass
    return resume_daily_run(spark, source_dir, wh)


def replay_daily_runs(
    spark: SparkSession, source_dir: str, first: str = REPLAY_FIRST, last: str = DEFAULT_AS_OF,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Replay the daily update for each run date from ``first`` to ``last`` from an empty warehouse.

    Each run sees the orders entered by its date with the status the decision
    feed gave them by then, so history accumulates orders as they finalise.  An
    order that is entered or decided only after it has left the hot window is never
    promoted, so a longer replay can keep a few orders less than a later start does.
    Returns the revenue history after the last run.
    """
    wh = warehouse or fresh_warehouse(spark)
    src = SourceTables(spark, source_dir)
    return pipeline.replay(spark, wh, pipeline.Sources.from_dir(spark, source_dir), src.status_decisions, first, last)


# -- streams ------------------------------------------------------------------

def stream_stage_orders(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the orders table through staging until no data is left; return the staged rows."""
    wh = warehouse or fresh_warehouse(spark)

    def terms() -> DataFrame:
        return SourceTables(spark, source_dir).crm_rent

    streams.start_stage_orders(spark, streams.table_stream_path(source_dir, "rent_orders"), terms, wh).awaitTermination()
    streams.retry_held_orders(terms(), wh)
    return streams.staged_orders(wh)


def stream_status_updates(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the decision feed into the current-status table; return that table."""
    wh = warehouse or fresh_warehouse(spark)
    streams.start_status_updates(spark, streams.table_stream_path(source_dir, "status_decisions"), wh).awaitTermination()
    return streams.current_status(wh)


def stream_daily_channel_orders(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the orders table into daily per-channel order and customer counts; return the result table."""
    wh = warehouse or fresh_warehouse(spark)
    streams.start_daily_channel_orders(spark, streams.table_stream_path(source_dir, "rent_orders"), wh).awaitTermination()
    return streams.daily_channel_orders(wh)


def stream_revenue_fact(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream orders, rental terms, lines and decisions into the revenue fact; return the fact."""
    wh = warehouse or fresh_warehouse(spark)
    paths = {name: streams.table_stream_path(source_dir, name) for name in revenue_stream.ORDER_KEYS}

    def items() -> DataFrame:
        return SourceTables(spark, source_dir).rental_items

    revenue_stream.start_revenue_fact(spark, paths, items, wh).awaitTermination()
    return revenue_stream.current_fact(wh)


def order_bursts(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Stream the orders table into the customers' bursts of orders less than an hour apart; return them."""
    wh = warehouse or fresh_warehouse(spark)
    bursts.start_order_bursts(spark, streams.table_stream_path(source_dir, "rent_orders"), wh).awaitTermination()
    return bursts.order_bursts(wh)


# -- approximate summaries and chain attribution -----------------------------

def approx_daily_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct customers per day, with exact order counts."""
    return approx.daily_buyers(SourceTables(spark, source_dir).rent_orders)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of accepted order value per month."""
    return approx.order_value_quantiles(analysis_fact(spark, source_dir))


def approx_top_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most frequent raw touch paths with their counts."""
    return approx.top_paths(SourceTables(spark, source_dir).rent_orders)


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel credit by removal effect in a first-order Markov chain over touch paths."""
    return markov.markov_attribution(SourceTables(spark, source_dir).rent_orders, fresh_warehouse(spark))


# -- models -------------------------------------------------------------------

def predict_order_acceptance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Acceptance probability of every pending order, from a model trained on decided orders."""
    src = SourceTables(spark, source_dir)
    features = models.acceptance_features(src.rent_orders, src.crm_rent, analysis_fact(spark, source_dir))
    return models.score_pending(features)


def predict_repeat_customer(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Probability that each customer orders again within 60 days of their latest order."""
    src = SourceTables(spark, source_dir)
    return models.predict_repeat(src.rent_orders, analysis_fact(spark, source_dir), as_of)


def customer_segments(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers clustered by recency, frequency and accepted spend."""
    src = SourceTables(spark, source_dir)
    return models.segment_customers(src.rent_orders, analysis_fact(spark, source_dir), as_of)


def forecast_channel_revenue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Next 28 days of accepted revenue and orders per last-touch channel."""
    src = SourceTables(spark, source_dir)
    return models.forecast_channels(analysis_fact(spark, source_dir), src.ad_costs, as_of)


def register_views(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store the fact, register it and the marts under stable view names, and list what clients see."""
    src = SourceTables(spark, source_dir)
    fact = refresh_revenue(spark, source_dir)
    names = views.register_views(spark, fact, src.category, src.ad_costs, as_of)
    return views.view_inventory(spark, names)


def channel_cohort_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted 90-day revenue per acquisition channel and cohort month."""
    return analytics.channel_cohort_ltv(analysis_fact(spark, source_dir))


def dq_status_drift(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Staged orders whose status no longer matches the source order."""
    src = SourceTables(spark, source_dir)
    return quality.status_drift(src.staged_orders, src.rent_orders, as_of, staging.STATUS_WINDOW_DAYS)


def dq_entry_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per day of delay between order date and entry, with cumulative shares."""
    return quality.entry_lag(SourceTables(spark, source_dir).rent_orders)


# -- budget, promotions and patterns -------------------------------------------

def plan_ad_budget(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each channel's ad spend earns over the following days, and next month's split of the budget."""
    days = budget.daily_spend_and_revenue(analysis_fact(spark, source_dir), SourceTables(spark, source_dir).ad_costs, as_of)
    return budget.plan_budget(days)


def promo_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each promo code changes in acceptance and revenue against like orders without one, with intervals."""
    return uplift.promo_uplift(uplift.order_outcomes(analysis_fact(spark, source_dir, keep=("rent_days",))))


def _rentals(spark: SparkSession, source_dir: str) -> DataFrame:
    src = SourceTables(spark, source_dir)
    return patterns.rentals(src.staged_orders, src.staged_lines)


def items_rented_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of items that the same customers rent, with how many do and how far that exceeds chance."""
    return patterns.items_rented_together(_rentals(spark, source_dir))


def frequent_touch_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequences of touches that at least one order in a hundred contains, and how many of those were accepted."""
    return patterns.frequent_touch_sequences(SourceTables(spark, source_dir).rent_orders)


def recommend_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five items for each customer that are new to them."""
    return patterns.recommend_items(_rentals(spark, source_dir))


# -- planning --------------------------------------------------------------------

def assign_animals(spark: SparkSession, source_dir: str) -> DataFrame:
    """An animal for every accepted rental, none out twice at once, with as few animals as possible."""
    src = SourceTables(spark, source_dir)
    return animals.assign_animals(src.staged_orders, src.staged_lines)


def project_final_revenue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Accepted revenue known so far and expected in the end for each order date of the last 60 days."""
    src = SourceTables(spark, source_dir)
    accepted = staging.order_status_history(src.rent_orders, src.status_decisions).where("status = 'accepted'")
    lines = maturing.line_revenue(src.rent_orders, src.crm_rent, src.order_lines, src.line_entries, src.item_prices)
    return maturing.project_final_revenue(maturing.revenue_changes(lines, accepted, as_of), as_of)
