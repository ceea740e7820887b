"""Tests that the key Bloom filter avoids shuffling most rows and leaves results unchanged."""

import pytest

from indexwake.operators.key_filter import KeyBloomFilter
from indexwake.operators.lookup import Lookup, null_safe_join
from tests.builders import tuples

KEYS = ["name", "number"]


def make_numbered_rows(spark):
    columns = ["nullif(string(id % 7), '0') AS name", "nullif(id, 0) AS number"]
    return spark.range(20_000).selectExpr(*columns)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(cramped):
    df = make_numbered_rows(cramped)
    keys = df.filter("nvl(number, 0) % 20 = 0")
    candidates, rejected = map(tuples, KeyBloomFilter(keys, 1_000).split(df))
    assert set(tuples(keys)) <= set(candidates) and len(candidates) < 1_200
    assert len({*candidates, *rejected}) == len(candidates) + len(rejected) == 20_000


@pytest.mark.parametrize(
    "session, kind",
    [
        ("spark", "bigint"),
        ("cramped", "bigint"),
        ("cramped", "int"),
        ("strained", "bigint"),
    ],
)
def test_lookup_matches_semi_and_anti_joins(request, session, kind):
    df = make_numbered_rows(request.getfixturevalue(session))
    keys = df.filter("nvl(number, 0) % 20 = 0").selectExpr(
        "name", f"{kind}(number) AS number"
    )
    lookup = Lookup.of(keys.union(keys))
    assert tuples(lookup.matching(df, KEYS)) == tuples(
        null_safe_join(df, keys, KEYS, "left_semi")
    )
    assert tuples(lookup.unmatched(df, KEYS)) == tuples(
        null_safe_join(df, keys, KEYS, "left_anti")
    )
