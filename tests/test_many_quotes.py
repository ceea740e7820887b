"""Tests for pricing actions when the quote table is too large to broadcast."""

from indexwake import enrich
from indexwake.operators import lookup
from tests.builders import make_actions, make_bars, tuples


def test_stock_quotes_are_checkpointed_once(strained, monkeypatch):
    checkpointed, checkpoint = [], lookup.checkpoint
    monkeypatch.setattr(
        lookup, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    bars = make_bars(strained, ("A", "2020-06-09", 1, 3), ("QQQ", "2020-06-09", 1, 2))
    priced = enrich(make_actions(strained, ("A", "2020-06-08", "2020-06-12")), bars)
    assert tuples(priced, "stock_return", "excess_return") == [(2, 1)]
    assert sum("entry_open" in df.columns for df in checkpointed) == 1
