"""Enrichment coverage metrics and the reasons for missing excess returns."""

from pyspark.sql import DataFrame

from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.lookup import join_lookup
from indexwake.study.enrichment import enrich_actions
from indexwake.study.hedges import DEFAULT_BENCHMARK, BenchmarkHedge

# Reasons an action has no excess return. The first matching condition takes precedence.
_UNENRICHED_REASONS = {
    "empty_period": "eff_date <= ann_date",
    "unknown_ticker": "first_bar_date IS NULL",
    "before_first_bar": "eff_date < first_bar_date",
    "after_last_bar": "ann_date >= last_bar_date",
    "no_bar_in_window": "entry_date IS NULL",
    "bad_stock_price": "stock_return IS NULL",
    "no_benchmark_bar": "hedge_entry_date IS NULL",
    "bad_benchmark_price": "true",
}


def enrichment_coverage(enriched: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of actions with and without an excess return."""
    unenriched_pct = (
        "coalesce(try_divide(100D * count_if(excess_return IS NULL), count(*)), 0D)"
    )
    return enriched.agg(
        *alias_expressions(
            total_count="count(*)",
            enriched_count="count(excess_return)",
            unenriched_count="count_if(excess_return IS NULL)",
            enriched_pct=f"100 - {unenriched_pct}",
            unenriched_pct=unenriched_pct,
        )
    )


def unenriched_reasons(
    actions: DataFrame, bars: DataFrame, benchmark: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Return the actions that have no excess return, each with its ``reason``."""
    enriched = enrich_actions(actions, bars, BenchmarkHedge(benchmark))
    unenriched = enriched.filter("excess_return IS NULL")
    date_ranges = bars.groupBy("symbol").agg(
        *alias_expressions(first_bar_date="min(date)", last_bar_date="max(date)")
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _UNENRICHED_REASONS.items()
    )
    with_reason = assign(
        join_lookup(unenriched, date_ranges, {"ticker": "symbol"}),
        reason=f"CASE {when_clauses} END",
    )
    return with_reason.select(*actions.columns, "reason")
