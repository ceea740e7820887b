import re
from collections import Counter

import numpy as np
import pytest

from indexwake.llm import jobs
from indexwake.llm.host_rules import fit_prior, judge_documents
from tests.llm.corpus import row_multiset, make_documents, generate_text, read_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_text_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.mark.parametrize("corpus", ["odd_corpus", "tiny_market"])
def test_text_statistics_match_reference(spark, corpus, request):
    data_dir = request.getfixturevalue(corpus)
    verdicts_df = jobs.host_quality_verdicts(spark, data_dir)
    expected = [
        (doc_id, *reference_text_statistics(text))
        for doc_id, text in read_texts(data_dir)
    ]
    assert row_multiset(verdicts_df, "doc_id", *STATISTICS) == Counter(expected)
    assert (True, True) not in row_multiset(verdicts_df, "base_failed", "kept")


def test_rejects_all_documents_from_bad_host_but_does_not_reject_small_host(spark):
    counts_by_host = {"spam": (40, 10), "small": (2, 1), None: (9, 1)}
    counts_by_host |= {f"good{i}": (4, 36) for i in range(60)}
    rows = [
        (text, host)
        for host, (num_failing, num_passing) in counts_by_host.items()
        for text in ["too short"] * num_failing + [generate_text(0, 25)] * num_passing
    ]
    verdict_counts = row_multiset(
        judge_documents(make_documents(spark, *zip(*rows))),
        "host",
        "host_rejected",
        "kept",
    )
    assert verdict_counts["spam", True, False] == 50
    assert (
        verdict_counts["small", False, True] == verdict_counts[None, False, True] == 1
    )
    assert verdict_counts["good0", False, True] == 36


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(5, 200, 2000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    host_counts_df = spark.createDataFrame(
        np.c_[sizes, failures].tolist(), ["documents", "failures"]
    )
    assert fit_prior(host_counts_df) == pytest.approx((2, 8), rel=0.15)


def test_shrinkage_estimates_and_verdicts_match_reference(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 25, 40)
    failures = rng.binomial(sizes, rng.beta(2, 3, len(sizes)))
    rows = [
        (i < failures[host], host)
        for host, size in enumerate(sizes)
        for i in range(size)
    ]
    texts = ["too short" if fails else generate_text(0, 25) for fails, _ in rows]

    # Method of moments: equate the rates' weighted dispersion to its beta-binomial expectation.
    mean = failures.sum() / sizes.sum()
    share_complements = 1 - sizes / sizes.sum()
    dispersion = (sizes * (failures / sizes - mean) ** 2).sum() / (mean * (1 - mean))
    prior_weight = ((sizes - 1) * share_complements).sum() / (
        dispersion - share_complements.sum()
    ) - 1
    rates = (failures + prior_weight * mean) / (sizes + prior_weight)

    hosts = [str(host) for _, host in rows]
    actual = sorted(judge_documents(make_documents(spark, texts, hosts)).collect())
    assert [row.host_failure_rate for row in actual] == pytest.approx(
        [rates[h] for _, h in rows]
    )
    assert [row.kept for row in actual] == [
        not fails and rates[h] <= 0.5 for fails, h in rows
    ]
    assert ((rates > 0.5) != (failures / sizes > 0.5)).any()
