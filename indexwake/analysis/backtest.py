"""Walk-forward backtest of the index effect, net of transaction costs."""

from pyspark.sql import DataFrame

from indexwake.errors import require_columns
from indexwake.functions.sql import (
    PRECEDING_ROWS_FRAME,
    CUMULATIVE_FRAME,
    assign,
    double,
    alias_expressions,
    over,
)
from indexwake.study.enrichment import HAS_EXCESS


def run_walk_forward_backtest(
    enriched: DataFrame, cost: float = 0.002, min_history: int = 30
) -> DataFrame:
    """Return the trading signal and net return per classification and entry quarter.

    To avoid look-ahead bias, the signal uses only the classification's actions that took effect
    before the quarter began. Given at least ``min_history`` of them, the strategy goes long
    (``side`` 1) if their mean excess return exceeds the per-trade ``cost``, and short (-1) if it is
    below ``-cost``. Actions without an excess return are ignored.

    A single aggregation computes each quarter's trade totals, history totals, and long and short
    wins. Subsequent windows have one row per quarter, regardless of classification size.
    """
    require_columns(
        enriched,
        ["classification", "entry_date", "eff_date", "excess_return"],
        "the actions",
    )
    cost_expr = double(cost)
    unpivot_expr = "stack(2, true, entry_date, false, eff_date) AS (is_trade, moment)"
    quarterly_totals = (
        enriched.filter(HAS_EXCESS)
        .selectExpr("classification", "excess_return", unpivot_expr)
        .groupBy(
            "classification",
            *alias_expressions(quarter_start="trunc(date(moment), 'quarter')"),
        )
        .agg(
            *alias_expressions(
                event_count="count_if(is_trade)",
                excess="sum(excess_return) FILTER (WHERE is_trade)",
                long_wins=f"count_if(is_trade AND excess_return > {cost_expr})",
                short_wins=f"count_if(is_trade AND -excess_return > {cost_expr})",
                completed="count_if(NOT is_trade)",
                completed_excess="sum(excess_return) FILTER (WHERE NOT is_trade)",
            )
        )
    )
    history_window, cumulative_window = (
        over(["classification"], ["quarter_start"], frame)
        for frame in (PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME)
    )
    with_history = assign(
        quarterly_totals,
        history_count=f"coalesce(sum(completed) {history_window}, 0)",
        history_mean=f"try_divide(sum(completed_excess) {history_window}, sum(completed) {history_window})",
    ).filter("event_count > 0")
    positions = assign(
        with_history,
        side=f"CASE WHEN history_count < {min_history} THEN 0 WHEN history_mean > {cost_expr} THEN 1 "
        f"WHEN -history_mean > {cost_expr} THEN -1 ELSE 0 END",
        net_return=f"IF(side = 0, 0D, side * excess - event_count * {cost_expr})",
    )
    return positions.selectExpr(
        "classification",
        "quarter_start",
        "event_count",
        "history_count",
        "history_mean",
        "side",
        "net_return",
        "CASE side WHEN 1 THEN long_wins WHEN -1 THEN short_wins END / event_count AS win_rate",
        f"sum(net_return) {cumulative_window} AS cumulative_return",
    )
