"""Tests that correcting a store too large for one task shuffles changed bars, not whole cells."""

from pathlib import Path

from indexwake import CleanBarStore, limits
from tests.builders import make_bars
from tests.metrics import shuffled_bytes
from tests.test_bar_store_patches import (
    QUARTER_BARS,
    SCATTERED_CORRECTIONS,
    assert_bars_equal,
)
from tests.test_bar_store_versions import correction, make_corrections, reference_bars


def test_rewrites_do_not_shuffle_unchanged_bars_or_accumulate_files(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(limits.ROWS_PER_TASK_KEY, "100")
    store = CleanBarStore(session, tmp_path).build(
        make_bars(session, *QUARTER_BARS), buckets=1
    )
    store.correct(make_corrections(session, *SCATTERED_CORRECTIONS))
    corrections = list(SCATTERED_CORRECTIONS)
    shuffle_sizes = []
    original_write = store._write

    def measure_and_write(part, is_packed, bars):
        shuffle_sizes.append(shuffled_bytes(lambda: bars))
        original_write(part, is_packed, bars)

    monkeypatch.setattr(store, "_write", measure_and_write)
    for batch_id in range(2):
        batch = [
            correction(
                symbol,
                day,
                10 + batch_id,
                close=6 + batch_id,
                is_cancel=i % 5 == batch_id,
            )
            for i, (symbol, day, *_) in enumerate(QUARTER_BARS[:: 20 + batch_id])
        ]
        manifest = store.correct(make_corrections(session, *batch)).manifest()
        corrections += batch
        assert_bars_equal(store.bars(), reference_bars(QUARTER_BARS, corrections))
        ((part, cells),) = manifest.rewritten.items()
        assert len(cells) == 3 and not manifest.patches
        assert len(
            list(Path(tmp_path, f"bars/part={part}").rglob("*.parquet"))
        ) <= 2 * len(cells)
    # Shuffling a stored bar costs more than 100 bytes.
    assert 0 < max(shuffle_sizes) < 60 * len(QUARTER_BARS)
