"""Streaming summaries and outlier alerts from the action feed.

Redelivered messages are deduplicated within a batch by a map-side distinct, and across batches by
a lookup in a table sorted by ID. Only the ID ranges present in the batch are read.
"""

from pyspark.sql import DataFrame, SparkSession

from indexwake.functions.sql import (
    PRECEDING_ROWS_FRAME,
    assign,
    alias_expressions,
    over,
)
from indexwake.operators.lookup import Lookup, null_safe_join, join_lookup
from indexwake.operators.ordered import OrderedGroups
from indexwake.operators.pruning import compute_covering_ranges, in_ranges_expr
from indexwake.scratch import checkpoint
from indexwake.sources.feeds import parse_feed_actions
from indexwake.sources.files import Location
from indexwake.sources.tables import AppendTable
from indexwake.streaming.events import PricingJob
from indexwake.study.enrichment import HAS_EXCESS
from indexwake.study.hedges import BenchmarkHedge, Hedge
from indexwake.study.outliers import (
    DEFAULT_THRESHOLD,
    compute_group_baseline,
    score_outliers,
)
from indexwake.study.summary import MEASURE_TYPES, MEASURED_COLUMNS

_GROUP_KEYS = ["classification"]
_IDS_PER_RANGE = 1 << 20

# Monotonic log-scale bins, each about 1% of the return's magnitude wide: a few thousand per group.
_RETURN_BIN_EXPR = (
    "int(sign(excess_return) * 100 * (ln(abs(excess_return) + 1e-4) - ln(1e-4)))"
)
_BIN_TOTALS = {
    "returns": "1L",
    "wins": "bigint(excess_return > 0)",
    "excess": "excess_return",
    "holding": "holding_period_trading_days",
    "first_days": "bigint(first_day_return IS NOT NULL)",
    "first_day": "first_day_return",
}


class LiveSummary(PricingJob):
    """Incrementally updates the group summary, counting each message once.

    Counts and sums are stored per group in a fine-grained histogram of returns. These provide every
    metric except the median, which is computed by rereading only the bins that contain it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        bars: DataFrame,
        hedge: Hedge = BenchmarkHedge(),
    ):
        super().__init__(spark, folder, bars, hedge)
        self.returns = self.append_table("returns", order="bin")
        self.seen = self.append_table("seen", order="action_id")
        self.bins = self.keyed_table("bins", [*_GROUP_KEYS, "bin"])
        self.summary = self.keyed_table("summary", _GROUP_KEYS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_feed_actions(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        priced_df = assign(
            self.price(_filter_new_messages(self.seen, batch_df)).filter(HAS_EXCESS),
            bin=_RETURN_BIN_EXPR,
        )
        self.returns.write(
            priced_df.select("action_id", *_GROUP_KEYS, "bin", *MEASURED_COLUMNS),
            batch_id,
        )
        new_returns_df = self.returns.read_batch(batch_id)
        self.seen.write(new_returns_df.select("action_id"), batch_id)
        self.bins.write(self._grown_bins(new_returns_df), batch_id)
        self.summary.write(
            self._summarized(new_returns_df.select(*_GROUP_KEYS).distinct()), batch_id
        )

    def result(self) -> DataFrame:
        return self.summary.read()

    def _grown_bins(self, new_returns_df: DataFrame) -> DataFrame:
        totals_df = new_returns_df.select(
            *self.bins.keys, *alias_expressions(**_BIN_TOTALS, is_new="true")
        )
        if self.bins.batches():
            totals_df = totals_df.unionByName(
                self.bins.read(), allowMissingColumns=True
            )
        agg_exprs = alias_expressions(
            **{name: f"sum({name})" for name in _BIN_TOTALS}, is_new="any(is_new)"
        )
        return (
            totals_df.groupBy(*self.bins.keys)
            .agg(*agg_exprs)
            .filter("is_new")
            .drop("is_new")
        )

    def _summarized(self, groups_df: DataFrame) -> DataFrame:
        bins_df = checkpoint(
            assign(
                null_safe_join(self.bins.read(), groups_df, _GROUP_KEYS, "left_semi"),
                below=f"coalesce(sum(returns) {over(_GROUP_KEYS, ['bin'], PRECEDING_ROWS_FRAME)}, 0)",
                middle=f"(sum(returns) {over(_GROUP_KEYS)} + 1) / 2",
            )
        )
        metrics_df = bins_df.groupBy(*_GROUP_KEYS).agg(
            *alias_expressions(
                event_count="sum(returns)",
                mean_excess_return="sum(excess) / sum(returns)",
                win_rate="sum(wins) / sum(returns)",
                avg_holding_period_trading_days="sum(holding) / sum(returns)",
                avg_first_day_return="try_divide(sum(first_day), sum(first_days))",
            )
        )
        return null_safe_join(metrics_df, self._medians(bins_df), _GROUP_KEYS).select(
            *_GROUP_KEYS, *MEASURE_TYPES
        )

    def _medians(self, bins_df: DataFrame) -> DataFrame:
        """Compute each group's median by averaging the one or two values at its ``middle`` rank."""
        contains_median = "below < ceil(middle) AND floor(middle) <= below + returns"
        median_bins_df = bins_df.filter(contains_median).select(
            *self.bins.keys, "below", "middle"
        )
        candidates_df = self.returns.read(
            in_ranges_expr("bin", compute_covering_ranges(median_bins_df, "bin", "bin"))
        )
        value_counts_df = (
            join_lookup(candidates_df, median_bins_df, self.bins.keys, "inner")
            .groupBy(*self.bins.keys, "below", "middle", "excess_return")
            .agg(*alias_expressions(returns="count(*)"))
        )
        ranked_df = OrderedGroups.by_range(
            value_counts_df, self.bins.keys, ["excess_return"]
        ).running(sums={"so_far": "returns"})
        return (
            assign(ranked_df, below="below + so_far - returns")
            .filter(contains_median)
            .groupBy(*_GROUP_KEYS)
            .agg(*alias_expressions(median_excess_return="avg(excess_return)"))
        )


class OutlierAlerts(PricingJob):
    """Writes one alert per message whose excess return is an outlier for its classification.

    The baseline is computed from the actions in ``history``, priced once against the same bars.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        bars: DataFrame,
        history: DataFrame,
        threshold: float = DEFAULT_THRESHOLD,
        hedge: Hedge = BenchmarkHedge(),
    ):
        super().__init__(spark, folder, bars, hedge)
        self.baseline = compute_group_baseline(self.price(history))
        self.threshold = threshold
        self.alerts = self.append_table("alerts", order="action_id")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_feed_actions(stream)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        priced_df = self.price(_filter_new_messages(self.alerts, batch_df))
        outliers_df = score_outliers(priced_df, self.threshold, self.baseline).filter(
            "is_outlier"
        )
        columns = ["action_id", "ticker", "classification", "excess_return", "z_score"]
        self.alerts.write(outliers_df.select(*columns), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _filter_new_messages(table: AppendTable, messages_df: DataFrame) -> DataFrame:
    messages_df = checkpoint(messages_df.distinct())
    if not table.batches():
        return messages_df
    ids_df = messages_df.select("action_id")
    id_ranges = compute_covering_ranges(
        ids_df, "action_id", "action_id", _IDS_PER_RANGE
    )
    existing_ids_df = table.read(in_ranges_expr("action_id", id_ranges)).select(
        "action_id"
    )
    seen_ids = Lookup.of(
        Lookup.of(ids_df).matching(existing_ids_df.dropna(), ["action_id"])
    )
    return (
        checkpoint(seen_ids.unmatched(messages_df, ["action_id"]))
        if seen_ids.row_count
        else messages_df
    )
