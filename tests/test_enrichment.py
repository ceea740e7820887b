import pytest
from pyspark.errors import PySparkException
from pytest import approx

from indexwake import (
    BenchmarkHedge,
    CustomHedge,
    DataQualityError,
    NoHedge,
    basket_hedge,
    enrich,
    hedge_by_name,
)
from indexwake.study.enrichment import ENRICHMENT_COLUMNS
from indexwake.study.hedges import HEDGE_DATES
from tests.builders import make_actions, parse_datetime, make_bars, index_rows_by, table

# Announced on a Monday and effective the following Sunday.
WINDOW = ("2020-06-01", "2020-06-07")
PRICES = {
    "QQQ": [(1, 1, 1), (2, 200, 201), (3, 201, 202), (5, 205, 208), (8, 1, 1)],
    "PLAIN": [(1, 1, 1), (2, 100, 101), (3, 101, 105), (5, 105, 110), (8, 1, 1)],
    "LATE": [(3, 50, 51), (4, 51, 55)],
    "HALTED": [(1, 10, 10), (8, 10, 10)],
    "ZERO_OPEN": [(2, 0, 10)],
    "ZERO_CLOSE": [(2, 100, 0)],
    "NAN_OPEN": [(2, float("nan"), 10), (3, 10, 11)],
    "REPEATED": [(2, 10, 11), (2, 99, 99), (3, 11, 12), (3, 1, 1)],
    "UNLISTED": [],
}


@pytest.fixture(scope="module")
def bars(spark):
    rows = [(symbol, *bar) for symbol, history in PRICES.items() for bar in history]
    return make_bars(
        spark,
        *[(symbol, f"2020-06-{day:02}", *prices) for symbol, day, *prices in rows],
    )


@pytest.fixture(scope="module")
def actions(spark):
    return make_actions(spark, *[(ticker, *WINDOW) for ticker in PRICES])


@pytest.fixture(scope="module")
def hedged(actions, bars):
    return index_rows_by(enrich(actions, bars), "ticker")


def enrichment_values(row) -> list:
    return [row[name] for name in ENRICHMENT_COLUMNS]


def test_entry_follows_announcement_and_exit_precedes_non_trading_day(hedged):
    entry_date, exit_date, *metrics = enrichment_values(hedged["PLAIN"])
    assert (entry_date, exit_date) == (
        parse_datetime("2020-06-02"),
        parse_datetime("2020-06-05"),
    )
    assert metrics == approx([100, 110, 200, 208, 3, 0.1, 0.04, 0.06, 0.01])


def test_benchmark_uses_its_own_trading_calendar(hedged):
    assert hedged["LATE"].entry_date == parse_datetime("2020-06-03")
    assert (hedged["LATE"].hedge_entry_open, hedged["LATE"].hedge_exit_close) == (
        200,
        208,
    )
    assert hedged["QQQ"].excess_return == 0


@pytest.mark.parametrize("ticker", ["HALTED", "UNLISTED"])
def test_empty_window_keeps_row_with_null_stock_and_hedge_columns(hedged, ticker):
    assert enrichment_values(hedged[ticker]) == [None] * 11


def test_zero_prices_are_reported_with_null_stock_return(hedged):
    zero_open = hedged["ZERO_OPEN"]
    zero_close = hedged["ZERO_CLOSE"]
    assert (
        zero_open.entry_open,
        zero_open.stock_return,
        zero_open.first_day_return,
    ) == (0, None, None)
    assert (
        zero_close.exit_close,
        zero_close.stock_return,
        zero_close.first_day_return,
    ) == (0, None, -1)


def test_missing_price_does_not_shift_entry_date(hedged):
    row = hedged["NAN_OPEN"]
    assert (row.entry_date, row.holding_period_trading_days) == (
        parse_datetime("2020-06-02"),
        2,
    )
    assert [
        row.entry_open,
        row.stock_return,
        row.excess_return,
        row.first_day_return,
    ] == [None] * 4


def test_duplicate_bars_use_first_prices_but_all_count_toward_holding_period(hedged):
    row = hedged["REPEATED"]
    assert (row.entry_open, row.exit_close, row.holding_period_trading_days) == (
        10,
        12,
        4,
    )


def test_holding_period_for_inverted_intraday_and_sentinel_windows(spark):
    bars = make_bars(
        spark, *[("A", f"2020-06-0{day} 16:00", 1, 1) for day in (1, 2, 3)]
    )
    holding_periods = {
        ("2020-06-03", "2020-06-01"): None,
        ("2020-06-02 16:00", "2020-06-02 16:00"): None,
        ("2020-06-01", "2020-06-03"): 2,
        ("2020-06-01 16:00", "2020-06-02 16:00"): 1,
        ("0001-01-01", "9999-12-31"): 3,
        (None, "2020-06-03"): None,
    }
    actions = make_actions(spark, *[("A", *window) for window in holding_periods])
    actual = enrich(actions, bars).orderBy("event_id").collect()
    assert [row.holding_period_trading_days for row in actual] == list(
        holding_periods.values()
    )


def test_unhedged_excess_return_equals_stock_return(actions, bars):
    rows = index_rows_by(enrich(actions, bars, hedge_by_name("no_hedge")), "ticker")
    assert all(row.excess_return == row.stock_return for row in rows.values())
    assert all(
        row.hedge_entry_open is row.hedge_exit_close is None for row in rows.values()
    )
    assert (rows["ZERO_OPEN"].hedge_return, rows["HALTED"].hedge_return) == (0, None)


def test_benchmark_without_bars_preserves_stock_columns(actions, bars):
    row = index_rows_by(enrich(actions, bars, BenchmarkHedge("qqq")), "ticker")["PLAIN"]
    assert (row.stock_return, row.hedge_return, row.excess_return) == (
        approx(0.1),
        None,
        None,
    )


def test_resolves_hedges_by_name():
    assert hedge_by_name("single_benchmark") == BenchmarkHedge("QQQ")
    assert hedge_by_name("single_benchmark", "ZBROAD") == BenchmarkHedge("ZBROAD")
    assert hedge_by_name("no_hedge", "ZBROAD") == NoHedge()
    with pytest.raises(ValueError, match="'options'"):
        hedge_by_name("options")


def test_custom_hedge_receives_only_date_columns(actions, bars):
    def compute_cash_return(windows, all_bars):
        assert tuple(windows.columns) == HEDGE_DATES and all_bars is bars
        return windows.selectExpr(
            "*", "0.01 * datediff(exit_date, entry_date) AS hedge_return"
        )

    rows = index_rows_by(
        enrich(actions, bars, CustomHedge(compute_cash_return)), "ticker"
    )
    assert rows["PLAIN"].excess_return == approx(0.07)
    assert (rows["LATE"].hedge_return, rows["HALTED"].hedge_return) == (0.01, None)


def test_basket_hedge_requires_all_constituents_on_exact_stock_dates(actions, bars):
    rows = index_rows_by(
        enrich(actions, bars, basket_hedge(["QQQ", "PLAIN"])), "ticker"
    )
    assert (rows["PLAIN"].hedge_return, rows["LATE"].hedge_return) == (
        approx(0.07),
        None,
    )


def test_preserves_extra_columns_and_duplicates_and_overwrites_old_results(
    actions, bars
):
    extra_columns = ["'x' AS `a.note`", "1 AS symbol", "2 AS date"]
    annotated = actions.union(actions).selectExpr("*", *extra_columns)
    enriched = enrich(enrich(annotated, bars, NoHedge()), bars)
    assert enriched.columns == [*annotated.columns, *ENRICHMENT_COLUMNS]
    assert enriched.count() == 2 * len(PRICES)
    assert enriched.filter("ticker = 'PLAIN'").first().hedge_return == approx(0.04)


def test_empty_inputs(actions, bars):
    assert enrich(actions.limit(0), bars).collect() == []
    unpriced = enrich(actions, bars.limit(0)).collect()
    assert [enrichment_values(row) for row in unpriced] == [[None] * 11] * len(PRICES)


def test_parses_string_dates_and_rejects_invalid_ones(spark, bars):
    schema = "ticker string, ann_date string, eff_date string"
    assert (
        enrich(table(spark, schema, [("PLAIN", *WINDOW)]), bars).first().exit_close
        == 110
    )
    with pytest.raises(PySparkException, match="Cannot read as a date: soon"):
        enrich(table(spark, schema, [("PLAIN", WINDOW[0], "soon")]), bars).collect()


def test_rejects_bars_with_missing_price_column(actions, bars):
    with pytest.raises(DataQualityError, match=r"\['close'\]"):
        enrich(actions, bars.drop("close"))
