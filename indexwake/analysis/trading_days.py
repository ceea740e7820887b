"""Point lookups on a stock's bars: nearest trading days and prices on exact dates."""

from pyspark.sql import DataFrame

from indexwake.operators.asof import asof_join
from indexwake.operators.day_filter import DayBloomFilter
from indexwake.operators.lookup import Lookup
from indexwake.sources.bar_cells import prune_by_symbol_months
from indexwake.sources.bars import first_bars


def add_next_trading_day(
    actions: DataFrame, bars: DataFrame, time_column: str, output_column: str
) -> DataFrame:
    """Add the ticker's first bar date strictly after ``time_column``, with no look-ahead limit."""
    return _add_nearest_trading_day(
        actions, bars, time_column, output_column, is_next=True
    )


def add_latest_trading_day(
    actions: DataFrame, bars: DataFrame, time_column: str, output_column: str
) -> DataFrame:
    """Add the ticker's latest bar date on or before ``time_column``, with no lookback limit."""
    return _add_nearest_trading_day(
        actions, bars, time_column, output_column, is_next=False
    )


def _add_nearest_trading_day(
    actions: DataFrame,
    bars: DataFrame,
    time_column: str,
    output_column: str,
    is_next: bool,
) -> DataFrame:
    lookup_keys = actions.selectExpr("ticker AS symbol", time_column)
    bars = prune_by_symbol_months(
        bars, lookup_keys, **{"since" if is_next else "until": time_column}
    )
    bloom_filter = DayBloomFilter(lookup_keys, ["symbol"], time_column, time_column)
    return asof_join(
        actions,
        bloom_filter.nearest_to_marks(bars, "date", pick="min" if is_next else "max"),
        keys={"ticker": "symbol"},
        time=time_column,
        history_time="date",
        values={output_column: "date"},
        direction="forward" if is_next else "backward",
        inclusive=not is_next,
    )


def add_event_date_prices(actions: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the close on the announcement date, and the open and close on the effective date.

    Dates must match exactly, with no fallback to a nearby date. Both lookups share one scan of
    the bars.
    """
    lookup_keys = actions.selectExpr(
        "ticker AS symbol", "explode(array(ann_date, eff_date)) AS date"
    )
    bars = prune_by_symbol_months(bars, lookup_keys, "date", "date")
    candidate_bars = DayBloomFilter(lookup_keys, ["symbol"], "date", "date").marked(
        bars, "date"
    )
    matched_bars = first_bars(candidate_bars).join(
        lookup_keys.distinct(), ["symbol", "date"], "left_semi"
    )
    prices = Lookup.of(
        matched_bars.selectExpr("symbol AS ticker", "date", "open", "close")
    )

    def select_announcement_close(bars: DataFrame) -> DataFrame:
        return bars.drop("open").toDF("ticker", "ann_date", "ann_close")

    def select_effective_prices(bars: DataFrame) -> DataFrame:
        return bars.toDF("ticker", "eff_date", "eff_open", "eff_close")

    with_announcement_close = prices.narrowed(select_announcement_close).attach_to(
        actions, ["ticker", "ann_date"]
    )
    return prices.narrowed(select_effective_prices).attach_to(
        with_announcement_close, ["ticker", "eff_date"]
    )
