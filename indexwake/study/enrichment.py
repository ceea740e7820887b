"""Enrich actions with entry and exit prices, holding period, and stock, hedge and excess returns."""

from dataclasses import replace

from pyspark.sql import DataFrame

from indexwake.errors import require_columns
from indexwake.functions.dates import parse_date_columns
from indexwake.functions.numbers import holding_return, relative_change
from indexwake.functions.sql import assign, quoted, make_temp_column_name
from indexwake.operators.lookup import Lookup
from indexwake.study.hedges import (
    HEDGE_COLUMNS,
    HEDGE_TRADING_DAYS,
    BenchmarkHedge,
    Hedge,
)
from indexwake.study.windows import (
    WINDOW_KEYS,
    join_window_results,
    distinct_windows,
    compute_window_quotes,
)

ENRICHMENT_COLUMNS = (
    "entry_date",
    "exit_date",
    "entry_open",
    "exit_close",
    "hedge_entry_open",
    "hedge_exit_close",
    "holding_period_trading_days",
    "stock_return",
    "hedge_return",
    "excess_return",
    "first_day_return",
)
HAS_EXCESS = "excess_return IS NOT NULL"


def enrich(
    actions: DataFrame, bars: DataFrame, hedge: Hedge = BenchmarkHedge()
) -> DataFrame:
    """Add the ``ENRICHMENT_COLUMNS`` to every action; other columns pass through.

    The added columns are all null if the stock has no bar in its window. Returns are simple returns
    on a long position, including for deletions. An unparseable action date fails the job.

    The bars are scanned once, eagerly, for both stocks and hedge, and only distinct windows are
    priced. For a :class:`CleanBarStore`, the scan is pruned to the months and buckets that overlap
    those windows. The returned DataFrame joins the resulting quotes to the actions.
    """
    passthrough = actions.drop(*ENRICHMENT_COLUMNS)
    aliases = [
        (
            make_temp_column_name(name.lower(), passthrough)
            if name.lower() in HEDGE_TRADING_DAYS
            else name
        )
        for name in passthrough.columns
    ]
    return (
        enrich_actions(passthrough.toDF(*aliases), bars, hedge)
        .selectExpr(*map(quoted, aliases), *ENRICHMENT_COLUMNS)
        .toDF(*passthrough.columns, *ENRICHMENT_COLUMNS)
    )


def enrich_actions(actions: DataFrame, bars: DataFrame, hedge: Hedge) -> DataFrame:
    """Like :func:`enrich`, but keep any extra hedge columns, such as its entry and exit dates."""
    require_columns(
        actions, ["ticker", "ann_date", "eff_date"], "the actions to enrich"
    )
    actions = parse_date_columns(
        actions.drop(*ENRICHMENT_COLUMNS), "ann_date", "eff_date", strict=True
    )
    windows = distinct_windows(actions, ["ticker", *hedge.symbols()])
    quotes = Lookup.of(compute_window_quotes(windows, bars))

    # No rows are filtered out, so re-materializing would not shrink the quotes enough to broadcast.
    stock_quotes = replace(quotes, table=rename_stock_quotes(quotes.table))
    hedged = hedge.apply(join_window_results(actions, stock_quotes), quotes, bars)
    hedge_exprs = {
        name: name if name in hedged.columns else "double(NULL)"
        for name in HEDGE_COLUMNS
    }
    return assign(
        hedged,
        **{
            name: f"IF(entry_date IS NOT NULL, {expr}, NULL)"
            for name, expr in hedge_exprs.items()
        },
        excess_return="stock_return - hedge_return",
    )


def rename_stock_quotes(quotes: DataFrame) -> DataFrame:
    """Project window quotes to an action's stock columns and compute the stock's returns.

    The first-day return validates only the open price, so a zero close yields -100%.
    """
    return quotes.selectExpr(
        *WINDOW_KEYS,
        "entry_date",
        "exit_date",
        "entry_open",
        "exit_close",
        "bar_rows AS holding_period_trading_days",
        f"{holding_return('entry_open', 'exit_close')} AS stock_return",
        f"{relative_change('entry_open', 'entry_close')} AS first_day_return",
    )
