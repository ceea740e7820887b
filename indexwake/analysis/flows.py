"""Estimated daily index fund flows per stock, relative to its average turnover."""

from pyspark.sql import DataFrame

from indexwake.analysis.index_history import deduplicate_index_changes
from indexwake.analysis.sessions import filter_bars_for_actions
from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.series import add_surrounding_rows
from indexwake.sources.bars import first_bars


def compute_net_index_flows(
    actions: DataFrame, bars: DataFrame, baseline_days: int = 60
) -> DataFrame:
    """Compute estimated buy, sell and net flows across all indexes per ticker and effective day.

    Index changes are deduplicated, and those without a positive estimate are counted in
    ``unsized_count``. ``turnover_mm`` is the mean traded value, in millions, over the last
    ``baseline_days`` bars up to the first announcement, excluding invalid prices and volumes.
    ``days_to_trade`` is the absolute net flow divided by that turnover.
    """

    def build_flow_expr(action: str) -> str:
        return f"sum(IF(action = '{action}' AND trade_est_mm > 0, trade_est_mm, 0D))"

    flows = (
        deduplicate_index_changes(actions, "trade_est_mm")
        .groupBy("ticker", *alias_expressions(eff_day="date(eff_date)"))
        .agg(
            *alias_expressions(
                change_count="count(*)",
                unsized_count="count(*) - count_if(trade_est_mm > 0)",
                buy_mm=build_flow_expr("add"),
                sell_mm=build_flow_expr("del"),
                net_mm=f"{build_flow_expr('add')} - {build_flow_expr('del')}",
                announced="min(ann_date)",
            )
        )
    )
    turnovers = first_bars(filter_bars_for_actions(bars, actions)).selectExpr(
        "symbol",
        "date",
        "IF(close > 0 AND volume >= 0, close * volume / 1e6, NULL) AS turnover",
    )
    valid_turnovers = "array_compact(earlier.turnover)"
    total_turnover = (
        f"aggregate({valid_turnovers}, 0D, (total, turnover) -> total + turnover)"
    )
    with_turnover = add_surrounding_rows(
        flows, turnovers, "ticker", "announced", baseline_days
    ).selectExpr(
        "* EXCEPT (announced, earlier, later)",
        f"try_divide({total_turnover}, array_size({valid_turnovers})) AS turnover_mm",
    )
    return assign(with_turnover, days_to_trade="try_divide(abs(net_mm), turnover_mm)")
