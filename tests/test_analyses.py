"""Hand-computed test cases for analysis rules that are easy to get subtly wrong."""

import random
from datetime import date

import pytest
from pytest import approx

from indexwake import NoHedge, enrich, load_bars
from indexwake.analysis.adjustments import (
    ADJUSTED_BARS_TABLE,
    compute_adjusted_returns,
    write_adjusted_bars,
)
from indexwake.analysis.event_time import (
    compute_abnormal_return_curve,
    compute_announcement_gaps,
    compute_timing_grid,
)
from indexwake.analysis.flows import compute_net_index_flows
from indexwake.analysis.index_history import (
    build_membership_intervals,
    count_overlapping_actions,
)
from indexwake.analysis.inference import (
    run_signed_rank_tests,
    summarize_unconfounded_sample,
)
from indexwake.analysis.peers import find_nearest_peers
from indexwake.analysis.positions import compute_window_excursions
from indexwake.analysis.robustness import flag_trailing_outliers
from indexwake.analysis.sessions import compute_session_returns
from indexwake.quality.prices import (
    missing_bar_gaps,
    price_jump_report,
    stale_price_runs,
)
from tests.builders import make_actions, parse_datetime, make_bars, table, tuples


def june(day: int) -> str:
    return f"2020-06-{day:02}"


def make_bar_rows(symbol: str, *prices) -> list[tuple]:
    """Build daily bar rows from 1 June. Each price is (open, close) or one value for both."""
    pairs = [price if isinstance(price, tuple) else (price, price) for price in prices]
    return [(symbol, june(day), *pair) for day, pair in enumerate(pairs, 1)]


def make_notices(spark, *rows):
    """Build a notices DataFrame from (symbol, day of June, type, amount) tuples."""
    schema = (
        "notice_id int, symbol string, ex_date date, notice_type string, split_ratio double, "
        "cash_per_share double"
    )
    notices = [
        (n, s, date(2020, 6, day), kind, x, x)
        for n, (s, day, kind, x) in enumerate(rows)
    ]
    return table(spark, schema, notices)


def test_overlap_count_excludes_adjacent_periods_and_same_event(spark):
    periods = [(1, "add", 1, 5), (1, "del", 1, 5), (2, "add", 5, 9), (3, "del", 4, 6)]
    periods.append((4, "add", 8, 2))
    schema = (
        "event_id int, action string, ann_date timestamp_ntz, eff_date timestamp_ntz"
    )
    actions = table(
        spark, schema, [(*key, june(ann), june(eff)) for *key, ann, eff in periods]
    )
    assert tuples(
        count_overlapping_actions(actions.selectExpr("*", "'A' AS ticker")).drop(
            "ticker"
        )
    ) == [
        (1, "add", 1, 1),
        (1, "del", 1, 0),
        (2, "add", 1, 1),
        (3, "del", 3, 2),
        (4, "add", 0, 0),
    ]


def test_same_day_deletion_and_addition_start_new_membership_interval(spark):
    changes = [
        ("del", 1),
        ("add", 2),
        ("add", 3),
        ("add", 5),
        ("del", 5),
        ("del", 7),
        ("add", 9),
    ]
    schema = "index_code string, ticker string, action string, eff_date timestamp_ntz"
    actions = table(
        spark, schema, [("X", "A", action, june(day)) for action, day in changes]
    )
    assert tuples(
        build_membership_intervals(actions), "member_from", "member_until"
    ) == [
        (parse_datetime(june(2)), parse_datetime(june(5))),
        (parse_datetime(june(5)), parse_datetime(june(7))),
        (parse_datetime(june(9)), None),
    ]


def test_dividends_use_split_adjusted_shares_as_of_ex_date(spark):
    bars = make_bars(spark, ("A", june(2), 100, 100), ("A", june(5), 49, 49))
    notices = [
        (1, "A", date(2020, 6, 2), "split", 10, None),
        (2, "A", date(2020, 6, 3), "dividend", None, 1),
        *[(3, "a", date(2020, 6, 5), "Split", 2, None)] * 2,
        (4, "A", date(2020, 6, 5), "dividend", None, 3),
    ]
    schema = (
        "notice_id int, symbol string, ex_date date, notice_type string, split_ratio double, "
        "cash_per_share double"
    )
    enriched = enrich(make_actions(spark, ("A", june(1), june(5))), bars, NoHedge())
    row = compute_adjusted_returns(enriched, table(spark, schema, notices)).first()
    assert (row.split_factor, row.dividends, row.adjusted_return) == (
        2,
        7,
        approx(0.05),
    )


def test_drawdown_is_measured_from_running_peak(spark):
    closes = [90, 150, 0, 105, 200, 90, None]
    bars = make_bars(
        spark, *[("A", june(day), 100, close) for day, close in enumerate(closes, 2)]
    )
    actions = make_actions(spark, ("A", june(1), june(6)), ("A", june(1), june(9)))
    excursions = compute_window_excursions(actions, bars)
    assert tuples(
        excursions, "max_drawdown", "best_return", "worst_return", "worst_date"
    ) == [
        (approx(0.3), 1.0, approx(-0.1), parse_datetime(june(2))),
        (approx(0.55), 1.0, approx(-0.1), parse_datetime(june(2))),
    ]


def test_missing_bar_gaps_ignore_weekends_and_days_outside_symbol_date_range(spark):
    days = {"QQQ": [1, 2, 3, 4, 5, 8, 9, 10], "A": [2, 4, 9], "B": [5, 8]}
    bars = make_bars(
        spark, *[(symbol, june(day), 1, 1) for symbol in days for day in days[symbol]]
    )
    assert tuples(missing_bar_gaps(bars)) == [
        ("A", date(2020, 6, 3), date(2020, 6, 3), 1),
        ("A", date(2020, 6, 5), date(2020, 6, 8), 2),
    ]


def test_trailing_z_score_is_numerically_stable_for_large_values(spark):
    exits = [(1, 1e9), (2, 1e9 + 1), (2, 1e9 + 2), (3, 1e9 + 4)]
    schema = "classification string, exit_date timestamp_ntz, excess_return double"
    scored = flag_trailing_outliers(
        table(spark, schema, [("a", june(day), x) for day, x in exits])
    )
    assert tuples(scored, "history_count", "z_score", "is_outlier") == [
        (0, None, False),
        *[(1, None, False)] * 2,
        (3, approx(3), True),
    ]


def test_signed_ranks_exclude_zeros_and_average_ties(spark):
    returns = [("a", x) for x in (0.0, 0.1, -0.1, 0.2, -90.0, None)]
    result = run_signed_rank_tests(
        table(spark, "classification string, excess_return double", returns)
    )
    assert result.first() == ("a", 4, 4.5, approx(-1 / 29.5**0.5))


@pytest.mark.parametrize("bars_per_band", [5, 10**9])
def test_nearest_peer_is_independent_of_band_size(spark, bars_per_band):
    rng = random.Random(1)
    volumes = [*range(1, 120), *[50] * 30, 4_000]
    stocks = {f"S{n}": (rng.choice("xxy"), rng.choice(volumes)) for n in range(200)}
    stocks["ALONE"] = ("z", 50)
    bars = table(
        spark,
        "symbol string, date timestamp_ntz, close double, volume bigint",
        [(symbol, june(1), 1, volume) for symbol, (_, volume) in stocks.items()],
    )
    listings = table(
        spark,
        "listing_id int, symbol string, sector string, valid_from date",
        [
            (0, symbol, sector, date(2020, 1, 1))
            for symbol, (sector, _) in stocks.items()
        ],
    )

    def find_peer(symbol: str) -> str | None:
        sector, volume = stocks[symbol]
        candidates = [
            name for name in stocks if name != symbol and stocks[name][0] == sector
        ]
        return min(
            candidates,
            key=lambda name: (abs(stocks[name][1] - volume), name),
            default=None,
        )

    peers = find_nearest_peers(
        bars, listings, bars.select("symbol", "date"), bars_per_band
    )
    assert dict(tuples(peers, "symbol", "peer_symbol")) == {
        name: find_peer(name) for name in stocks
    }


def test_announcement_gap_spans_last_close_to_next_open(spark):
    bars = make_bars(
        spark,
        *make_bar_rows("A", 9, 10, (12, 13)),
        *make_bar_rows("QQQ", 99, 100, (101, 90)),
    )
    actions = make_actions(spark, ("A", june(2), june(3)), ("A", "2020-05-29", june(3)))
    columns = [
        "event_id",
        "last_close_date",
        "entry_date",
        "gap_return",
        "excess_gap_return",
    ]
    assert tuples(compute_announcement_gaps(actions, bars), *columns) == [
        (0, parse_datetime(june(2)), parse_datetime(june(3)), approx(0.2), approx(0.19))
    ]


def test_abnormal_return_curve_averages_available_returns_per_offset(spark):
    prices = [*make_bar_rows("A", 100, 110, 132, 99), *make_bar_rows("B", 50, 50, 45)]
    bars = make_bars(spark, *prices, *make_bar_rows("QQQ", 100, 100, 110, 110))
    actions = make_actions(spark, ("A", june(2), june(4)), ("B", june(2), june(4)))
    returns = compute_session_returns(bars)
    curve = compute_abnormal_return_curve(
        enrich(actions, bars), returns, days_before=5, days_after=1
    )
    assert tuples(curve.drop("classification")) == [
        approx((-1, 2, 0.05, 0.05)),
        approx((0, 2, -0.05, 0)),
        approx((1, 1, -0.25, -0.25)),
    ]


def test_timing_grid_shifts_entry_and_exit_and_excludes_exit_before_entry(spark):
    prices = make_bar_rows("A", 9, (10, 11), (20, 22), (30, 33))
    bars = make_bars(spark, *prices, *make_bar_rows("QQQ", 100, 100, 100, (100, 200)))
    actions = make_actions(spark, ("A", june(1), june(3)))
    grid = compute_timing_grid(actions, bars, max_entry_delay=1, max_exit_shift=1)
    assert tuples(
        grid, "entry_delay", "exit_shift", "mean_excess_return", "win_rate"
    ) == [
        approx((0, -1, 0.1, 1)),
        approx((0, 0, 1.2, 1)),
        approx((0, 1, 1.3, 1)),
        approx((1, 0, 0.1, 1)),
        approx((1, 1, -0.35, 0)),
    ]


def test_clean_sample_excludes_duplicate_reports_and_overlapping_actions(spark):
    reports = [
        ("BIG", "ALONE", 1, 5, 0.1),
        ("BIG", "ALONE", 1, 5, 0.1),
        ("BIG", "ALONE", 5, 9, 0.3),
        ("BIG", "TWICE", 1, 5, -0.5),
        ("MID", "TWICE", 1, 5, -0.5),
    ]
    schema = (
        "event_id int, index_code string, ticker string, ann_date timestamp_ntz, "
        "eff_date timestamp_ntz, excess_return double"
    )
    rows = [
        (n, *key, june(ann), june(eff), ret)
        for n, (*key, ann, eff, ret) in enumerate(reports)
    ]
    constants = ["'add' action", "'x' classification", "1 holding_period_trading_days"]
    enriched = table(spark, schema, rows).selectExpr(
        "*", *constants, "0D first_day_return"
    )
    actual = tuples(
        summarize_unconfounded_sample(enriched),
        "sample",
        "event_count",
        "mean_excess_return",
    )
    assert actual == [("all", 5, approx(-0.1)), ("clean", 2, approx(0.2))]


def test_stale_run_requires_three_bars_with_identical_non_null_prices(spark):
    bars = make_bars(
        spark, *make_bar_rows("A", 5, 5, 6, 6, 6, (7, 6), None, None, None)
    )
    assert tuples(stale_price_runs(bars)) == [
        ("A", parse_datetime(june(3)), parse_datetime(june(5)), 3, 6)
    ]


def test_price_jump_is_explained_only_by_notice_between_its_sessions(spark):
    bars = make_bars(spark, *make_bar_rows("A", 100, 51, 52, 26))
    report = price_jump_report(
        bars, make_notices(spark, ("A", 2, "split", 2), ("A", 5, "split", 2))
    )
    assert tuples(
        report, "date", "daily_return", "adjusted_return", "is_explained"
    ) == [
        (parse_datetime(june(2)), approx(-0.49), approx(0.02), True),
        (parse_datetime(june(4)), -0.5, -0.5, False),
    ]


def test_history_is_back_adjusted_and_loadable_as_bars(spark, tmp_path, caplog):
    bars = make_bars(spark, *make_bar_rows("A", 100, (100, 0), 45)).selectExpr(
        "*", "10L AS volume"
    )
    usable = [("A", 3, "split", 2), ("a", 3, "dividend", 2), ("A", 3, "dividend", 3)]
    unusable = [
        ("A", 1, "dividend", 1),
        ("A", 9, "dividend", 45),
        ("A", 2, "merger", 2),
    ]
    adjusted = write_adjusted_bars(
        bars, make_notices(spark, *usable, *unusable), tmp_path
    )
    assert [row[2:] for row in tuples(adjusted)] == [
        approx((45, 45, 20, 2, 0.9)),
        approx((45, 0, 20, 2, 0.9)),
        (45, 45, 10, 1, 1),
    ]
    assert "3 notices could not be used; 1 of them" in caplog.text
    assert load_bars(spark, tmp_path / ADJUSTED_BARS_TABLE).count() == 3


def test_flows_are_deduplicated_and_netted_across_indexes(spark):
    reports = [("BIG", "add", 3, 30), ("BIG", "add", 3, 99), ("MID", "del", 2, 90)]
    reports += [("MID", "add", 3, 20), (None, "add", 3, None)]
    schema = (
        "event_id int, index_code string, action string, ann_date timestamp_ntz, "
        "trade_est_mm double"
    )
    rows = [
        (n, code, side, june(day), size)
        for n, (code, side, day, size) in enumerate(reports)
    ]
    actions = table(spark, schema, rows).selectExpr(
        "*", "'A' AS ticker", f"timestamp_ntz'{june(9)}' AS eff_date"
    )
    bars = make_bars(spark, *make_bar_rows("A", 4, 6, 1000)).selectExpr(
        "*", "2000000L AS volume"
    )
    (flow,) = tuples(compute_net_index_flows(actions, bars))
    assert flow == ("A", date(2020, 6, 9), 4, 1, 50, 90, -40, 10, 4)
