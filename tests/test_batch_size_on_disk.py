"""Tests for the on-disk size of stored streaming batches."""

from indexwake.sources.tables import AppendTable


def test_stored_batch_is_smaller_than_default_parquet(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "pmod(hash(id), 1000000) / 100D AS price")
    table = AppendTable(spark, tmp_path / "table")
    table.write(df, 0)
    df.write.parquet(str(tmp_path / "plain"))
    stored_bytes, default_bytes = (
        sum(file.stat().st_size for file in (tmp_path / name).rglob("*.parquet"))
        for name in ("table", "plain")
    )
    assert sorted(table.read().collect()) == sorted(df.collect())
    assert stored_bytes < 0.75 * default_bytes
