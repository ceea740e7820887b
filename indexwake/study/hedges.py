"""Hedge strategies. A stock's excess return is its own return minus the hedge return."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from indexwake.errors import require_columns
from indexwake.functions.numbers import finite, holding_return
from indexwake.functions.sql import assign, alias_expressions
from indexwake.operators.lookup import Lookup, join_lookup, prepare_lookup_table
from indexwake.sources.bar_cells import filter_by_symbols
from indexwake.sources.bars import first_bars
from indexwake.study.windows import (
    WINDOW_KEYS,
    join_window_results,
    distinct_windows,
    compute_window_quotes,
)

# The default benchmark symbol and the hedge names accepted in a config.
DEFAULT_BENCHMARK = "QQQ"
HEDGE_NAMES = ("single_benchmark", "no_hedge")

HEDGE_COLUMNS = ("hedge_entry_open", "hedge_exit_close", "hedge_return")
# Extra columns added by symbol-based hedges: their own entry and exit dates.
HEDGE_TRADING_DAYS = ("hedge_entry_date", "hedge_exit_date")
HEDGE_DATES = ("ann_date", "eff_date", "entry_date", "exit_date")


class Hedge(ABC):
    """Base class for hedge strategies. :class:`CustomHedge` is usually enough for custom logic."""

    def symbols(self) -> list[Column]:
        """Return the symbols to price over each action's window, in the same scan as its stock."""
        return []

    @abstractmethod
    def apply(
        self, priced_actions: DataFrame, quotes: Lookup, bars: DataFrame
    ) -> DataFrame:
        """Add ``hedge_return`` and any other available ``HEDGE_COLUMNS`` to priced actions."""


@dataclass(frozen=True)
class NoHedge(Hedge):
    """Uses a hedge return of zero, so the excess return equals the stock return."""

    def apply(
        self, priced_actions: DataFrame, quotes: Lookup, bars: DataFrame
    ) -> DataFrame:
        return assign(priced_actions, hedge_return="0D")


@dataclass(frozen=True)
class BenchmarkHedge(Hedge):
    """Hedges with one symbol, held over the action's window on its own trading calendar.

    The symbol is matched against the cleaned bars without being normalized.
    """

    symbol: str = DEFAULT_BENCHMARK

    def symbols(self) -> list[Column]:
        return [lit(self.symbol)]

    def apply(
        self, priced_actions: DataFrame, quotes: Lookup, bars: DataFrame
    ) -> DataFrame:
        return quotes.narrowed(self._own_quotes).attach_to(
            priced_actions, ["ann_date", "eff_date"]
        )

    def _own_quotes(self, quotes: DataFrame) -> DataFrame:
        return hedge_quotes(quotes.filter(col("symbol") == self.symbol)).drop("symbol")


@dataclass(frozen=True)
class PerActionHedge(Hedge):
    """Like :class:`BenchmarkHedge`, but reads each action's hedge symbol from ``column``."""

    column: str = "hedge_symbol"

    def symbols(self) -> list[Column]:
        return [col(self.column)]

    def apply(
        self, priced_actions: DataFrame, quotes: Lookup, bars: DataFrame
    ) -> DataFrame:
        return join_window_results(
            priced_actions, quotes.narrowed(hedge_quotes), symbol=self.column
        )


@dataclass(frozen=True)
class CustomHedge(Hedge):
    """Hedges with a user-supplied pricing function that takes ``(windows, bars)``.

    ``windows`` contains the distinct ``HEDGE_DATES`` of the actions whose stock could be traded,
    with no ticker column. The function must return at most one row per window, with those four
    dates, ``hedge_return`` and optionally the other ``HEDGE_COLUMNS``.
    """

    price: Callable[[DataFrame, DataFrame], DataFrame]

    def apply(
        self, priced_actions: DataFrame, quotes: Lookup, bars: DataFrame
    ) -> DataFrame:
        hedge_returns = self.price(quotes.table.select(*HEDGE_DATES).distinct(), bars)
        require_columns(
            hedge_returns,
            [*HEDGE_DATES, "hedge_return"],
            "the result of the custom hedge",
        )
        result_columns = [
            name for name in HEDGE_COLUMNS if name in hedge_returns.columns
        ]
        result_exprs = [f"{finite(name)} AS {name}" for name in result_columns]
        return join_lookup(
            priced_actions,
            hedge_returns.selectExpr(*HEDGE_DATES, *result_exprs),
            HEDGE_DATES,
        )


def hedge_by_name(name: str, symbol: str | None = None) -> Hedge:
    """Create a hedge from its config name: ``single_benchmark`` or ``no_hedge``."""
    if name not in HEDGE_NAMES:
        raise ValueError(f"There is no hedge named {name!r}; choose from {HEDGE_NAMES}")
    return (
        NoHedge() if name == "no_hedge" else BenchmarkHedge(symbol or DEFAULT_BENCHMARK)
    )


def basket_hedge(symbols: Sequence[str]) -> CustomHedge:
    """Create an equal-weight basket hedge that trades on the stock's exact entry and exit dates.

    The basket return is null unless every constituent has a return.
    """
    symbols = sorted(set(symbols))

    def compute_basket_returns(windows: DataFrame, bars: DataFrame) -> DataFrame:
        prices = prepare_lookup_table(first_bars(filter_by_symbols(bars, symbols)))
        opens = prices.selectExpr("symbol", "date AS entry_date", "open")
        closes = prices.selectExpr("symbol", "date AS exit_date", "close")
        window_prices = windows.join(opens, "entry_date").join(
            closes, ["symbol", "exit_date"]
        )
        symbol_return = holding_return("open", "close")
        basket_return = (
            f"IF(count({symbol_return}) = {len(symbols)}, avg({symbol_return}), NULL)"
        )
        return window_prices.groupBy(*HEDGE_DATES).agg(
            *alias_expressions(hedge_return=basket_return)
        )

    return CustomHedge(compute_basket_returns)


def benchmark_returns(
    windows: DataFrame, bars: DataFrame, symbol: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Add the benchmark's entry, exit and return between ``ann_date`` and ``eff_date``."""
    quotes = compute_window_quotes(
        distinct_windows(windows, [lit(symbol)]), filter_by_symbols(bars, [symbol])
    )
    return BenchmarkHedge(symbol).apply(windows, Lookup.of(quotes), bars)


def hedge_quotes(quotes: DataFrame) -> DataFrame:
    """Project window quotes to an action's hedge columns and compute ``hedge_return``."""
    return quotes.selectExpr(
        *WINDOW_KEYS,
        "entry_date AS hedge_entry_date",
        "exit_date AS hedge_exit_date",
        "entry_open AS hedge_entry_open",
        "exit_close AS hedge_exit_close",
        f"{holding_return('entry_open', 'exit_close')} AS hedge_return",
    )
