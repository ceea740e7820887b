import string
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from indexwake.llm import jobs, line_dedup
from indexwake.llm.line_dedup import deduplicate_lines
from indexwake.llm.line_index import LineIndex
from indexwake.llm.perfect_hash import PerfectHash
from indexwake.scratch import scratch_table
from tests.llm.corpus import row_multiset, make_documents, read_texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_line_dedup(rows) -> Counter:
    def normalize(line):
        return line.strip(string.whitespace).translate(LOWER)

    def get_rank(doc_id):
        return -np.inf if doc_id is None else doc_id

    doc_ranks_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in text.split("\n"):
            doc_ranks_by_line[normalize(line)].add(get_rank(doc_id))
    max_rank_by_line = {
        k: max(ranks)
        for k, ranks in doc_ranks_by_line.items()
        if len(k) >= 40 and len(ranks) >= 5
    }

    results = Counter()
    for doc_id, text in rows:
        lines = text.split("\n")
        kept_lines = [
            line
            for line in lines
            if max_rank_by_line.get(normalize(line), get_rank(doc_id))
            == get_rank(doc_id)
        ]
        digest = sha256("\n".join(kept_lines).encode()).hexdigest()
        results[doc_id, len(lines), len(lines) - len(kept_lines), digest] += 1
    return results


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_perfect_hash_assigns_unique_slot_per_key(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 2), np.uint64)
    keys[: size // 2, 0] = 7
    perfect_hash = PerfectHash.of(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * size + 256


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.of(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize(
    "session, corpus",
    [("spark", "odd_corpus"), ("strained", "odd_corpus"), ("spark", "small_market")],
)
def test_results_match_reference_with_and_without_broadcast(session, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    actual = row_multiset(
        jobs.common_line_removal(request.getfixturevalue(session), data_dir)
    )
    assert actual == reference_line_dedup(read_texts(data_dir))
    assert any(num_dropped for _, _, num_dropped, _ in actual)


def test_thresholds_count_code_points_and_distinct_documents(spark):
    short, long, rare = "é" * 39, "é" * 40, "x" * 40
    docs = make_documents(
        spark, [f"{short}\n{long}\n{rare}\n{rare}"] * 4 + [f"{short}\n{long}\n{long}"]
    )
    index = LineIndex.of(docs)
    assert row_multiset(deduplicate_lines(docs, 5, index), "kept_text") == {
        (f"{short}\n{rare}\n{rare}",): 4,
        (f"{short}\n{long}\n{long}",): 1,
    }
    assert row_multiset(deduplicate_lines(docs, 4, index), "n_dropped") == {
        (3,): 3,
        (1,): 1,
        (0,): 1,
    }


def test_rare_lines_add_no_probed_shards_and_few_shuffled_hashes(strained, monkeypatch):
    def make_lines(prefix: str, indices) -> list[str]:
        return [f"{prefix} line {i:040}" for i in indices]

    common_lines = make_lines("common", range(250)) + make_lines(
        "fairly common", range(30)
    )
    texts = [
        "\n".join(
            common_lines[: 280 if i < 5 else 250]
            + make_lines("rare", range(i, 6_400, 10))
        )
        for i in range(10)
    ]
    docs = make_documents(strained, texts)
    index = LineIndex.of(docs)
    shard_counts = row_multiset(index.shards, "most_documents", "buckets")
    assert shard_counts == {(1, 64): 64, (5, 1): 1, (10, 4): 4}

    scratch_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "scratch_table",
        lambda df: scratch_dfs.append(scratch_table(df)) or scratch_dfs[-1],
    )
    result_df = deduplicate_lines(docs, 5, index).selectExpr(
        "document.doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256)"
    )
    assert row_multiset(result_df) == reference_line_dedup(list(enumerate(texts)))
    assert 2_650 <= scratch_dfs[0].count() < 2_700
