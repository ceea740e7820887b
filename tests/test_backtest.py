from datetime import date

from pytest import approx

from indexwake.analysis.backtest import run_walk_forward_backtest
from tests.builders import table, tuples

SCHEMA = "classification string, entry_date timestamp_ntz, eff_date timestamp_ntz, "
SCHEMA += "excess_return double"


def test_signal_uses_only_events_completed_before_quarter_start(spark):
    rows = [
        *[("a", "2020-02-03", "2020-03-31 23:59", 0.25)] * 2,
        ("a", "2020-03-30", "2020-04-01", -4.0),
        ("a", "2020-04-01", "2020-04-09", 0.5),
        ("a", "2020-06-30", "2099-12-31", 0.125),
        ("a", "2020-05-04", "2020-05-05", None),
        ("a", "2021-01-04", "2021-01-08", -0.25),
    ]
    result = run_walk_forward_backtest(
        table(spark, SCHEMA, rows), cost=0.125, min_history=2
    )
    assert tuples(result.drop("classification")) == [
        (date(2020, 1, 1), 3, 0, None, 0, 0, None, 0),
        (date(2020, 4, 1), 2, 2, 0.25, 1, 0.375, 0.5, 0.375),
        (date(2021, 1, 1), 1, 4, -0.75, -1, 0.125, 1.0, 0.5),
    ]


def test_does_not_trade_with_insufficient_history_or_edge(spark):
    q2_rows = [
        (group, "2020-04-01", "2020-04-09", 1.0) for group in ("short", "small", None)
    ]
    history = [("short", 1.0)] + [("small", -0.125), (None, 0.25)] * 2
    rows = [
        (group, "2020-02-03", "2020-02-07", excess) for group, excess in history
    ] + q2_rows
    result = run_walk_forward_backtest(
        table(spark, SCHEMA, rows), cost=0.125, min_history=2
    )
    assert tuples(
        result.filter("history_count > 0"), "classification", "side", "net_return"
    ) == [
        (None, 1, approx(0.875)),
        ("short", 0, 0),
        ("small", 0, 0),
    ]
