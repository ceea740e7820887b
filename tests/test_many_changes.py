"""Tests for diffing two store versions when the change set is too large to broadcast."""

from indexwake import CleanBarStore
from indexwake.maintenance.store_changes import find_changed_bars
from tests.builders import make_bars, tuples
from tests.test_bar_store_patches import QUARTER_BARS
from tests.test_bar_store_versions import (
    correction,
    make_corrections,
    reference_bars,
    reference_changes,
)


def test_large_diff_uses_one_shuffle_across_bucket_layouts(spark, cramped, tmp_path):
    corrections = [
        correction(symbol, day, i, close=5, is_cancel=i % 7 == 0)
        for i, (symbol, day, *_) in enumerate(
            [*QUARTER_BARS[:300], ("NEW", "2020-06-01")]
        )
    ]
    corrections.append(correction("ABSENT", "2020-06-01", 999, is_cancel=True))
    store = CleanBarStore(spark, tmp_path).build(
        make_bars(spark, *QUARTER_BARS), buckets=1
    )
    store.correct(make_corrections(spark, *corrections)).compact(buckets=4)

    changes = find_changed_bars(CleanBarStore(cramped, tmp_path), store.manifest(1))
    expected = reference_changes(
        reference_bars(QUARTER_BARS, []), reference_bars(QUARTER_BARS, corrections)
    )
    assert tuples(changes, "symbol", "date", "change") == expected
    plan = changes._jdf.queryExecution().executedPlan().toString().splitlines()
    assert (
        sum("Exchange hashpartitioning" in line and "symbol" in line for line in plan)
        == 1
    )
