"""Tests for PII detection and masking. All addresses, numbers and handles are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import regex

from indexwake.llm import jobs
from indexwake.llm.bootstrapping import BootstrappingConfig
from indexwake.llm.mentions import CANDIDATE_KIND, MENTION_KINDS, find_mentions
from indexwake.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.corpus import row_multiset, make_documents, generate_text, read_texts

WORD = regex.compile(r"\p{L}+")


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    reversed_digits = digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(digits(value)) <= 15),
}


def reference_seed_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mentions_found_plainly(text: str) -> list[tuple[tuple, str, set[str]]]:
    """Return the span, value and context patterns of each seed and candidate mention."""
    seeds = reference_seed_spans(text)
    candidates = [
        (CANDIDATE_KIND, *match.span())
        for match in re.finditer(MENTION_KINDS[CANDIDATE_KIND].pattern, text, re.ASCII)
        if len(match[0]) >= 6 and (len(digits(match[0])) >= 4 or "@" in match[0])
    ]
    mentions = []
    for kind, start, end in seeds + candidates:
        if kind == CANDIDATE_KIND and any(
            start < seed_end and seed_start < end for _, seed_start, seed_end in seeds
        ):
            continue
        same_kind_spans = [span for span in seeds + candidates if span[0] == kind]
        left = max(
            [span_end for _, _, span_end in same_kind_spans if span_end <= start],
            default=0,
        )
        right = min(
            [span_start for _, span_start, _ in same_kind_spans if span_start >= end],
            default=len(text),
        )
        before = text[left:start].lower().split()
        after = text[end:right].lower().split()
        contexts = [
            (before[-1:], []),
            (before[-2:], []),
            (before[-1:], after[:1]),
            ([], after[:2]),
        ]
        patterns = {" ".join([*prefix, "_", *suffix]) for prefix, suffix in contexts}
        mentions.append(
            ((kind, start, end), text[start:end], set(filter(WORD.search, patterns)))
        )
    return mentions


def reference_pii_spans(texts: list[str]) -> list[list[tuple]]:
    """Return the PII spans of each text, rescoring all patterns and values until convergence."""
    mentions = list(map(mentions_found_plainly, texts))
    values_by_pattern = defaultdict(set)
    scores = {
        value: 1000
        for doc_mentions in mentions
        for span, value, _ in doc_mentions
        if span[0] != CANDIDATE_KIND
    }
    for _, value, patterns in (
        mention for doc_mentions in mentions for mention in doc_mentions
    ):
        for pattern in patterns:
            values_by_pattern[pattern].add(value)
    word_counts = Counter(word for text in texts for word in WORD.findall(text.lower()))
    base_rate, previous_scores = 2 * len(scores) / word_counts.total(), None

    def log_likelihood(hits, trials, rate):
        return hits * math.log(rate) + (
            trials > hits and (trials - hits) * math.log(1 - rate)
        )

    while scores != previous_scores:
        previous_scores = dict(scores)
        for pattern, values in values_by_pattern.items():
            hits = len(values & previous_scores.keys())
            trials = max(
                min(word_counts[word] for word in WORD.findall(pattern)), len(values)
            )
            confidence = sum(previous_scores.get(value, 0) for value in values) // (
                len(values) + 1
            )
            if hits < 3 or confidence < 700 or hits <= base_rate * trials:
                continue
            log_likelihood_ratio = log_likelihood(
                hits, trials, hits / trials
            ) - log_likelihood(hits, trials, base_rate)
            if log_likelihood_ratio > math.log(word_counts.total()):
                scores |= {
                    v: max(scores.get(v, 0), confidence * 9 // 10) for v in values
                }
    spans_by_doc = [
        [span for span, value, _ in doc_mentions if value in scores]
        for doc_mentions in mentions
    ]
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_by_doc]


def collect_pii_spans(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(
        find_personal_data(make_documents(spark, texts), keep=["doc_id"]).collect()
    )
    return [[span[:3] for span in row.spans] for row in rows]


def collect_masked_texts(spark, texts, **settings) -> list[str]:
    rows = mask_personal_data(
        make_documents(spark, texts), BootstrappingConfig(**settings)
    ).collect()
    return [row.text for row in sorted(rows)]


@pytest.mark.parametrize("corpus", ["odd_corpus", "small_market"])
def test_seed_spans_match_reference(spark, corpus, request):
    corpus_dir = request.getfixturevalue(corpus)
    expected = Counter()
    for doc_id, text in read_texts(corpus_dir):
        spans = reference_seed_spans(text)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected[doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()] += 1
    actual_df = jobs.personal_data_spans(spark, corpus_dir)
    assert row_multiset(actual_df, *actual_df.columns[:6]) == expected


def test_adjacent_and_overlapping_seeds_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+_ 1a😀",
        "b@c.de",
        "1.2.3.4",
        "256",
        "4111111111111111",
        "+49 30 1234567",
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    assert collect_pii_spans(spark, texts) == reference_pii_spans(texts)
    assert row_multiset(
        find_mentions(make_documents(spark, texts)), "doc_id", "kind", "start", "end"
    ) == Counter(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span, _, _ in mentions_found_plainly(text)
    )


def test_scores_keep_increasing_after_known_value_set_stabilizes(spark):
    texts = [f"reach u{i}@example.org" for i in range(70)]
    texts += [f"{word} @handle_{i}" for i in range(20) for word in ("reach", "ping")]
    actual = collect_pii_spans(spark, [*texts, "ping @stranger_1"])
    assert actual == reference_pii_spans([*texts, "ping @stranger_1"])
    assert actual[-1] == [(CANDIDATE_KIND, 5, 16)]


def test_confidence_propagates_through_long_pattern_chain(spark):
    # Each context word reaches the confidence threshold only via the handle the previous one scored.
    # The words differ only in their first letter, far from the values.
    words = [letter + "z" * 60 for letter in "abcdef"]
    texts = [
        f"{word} {word[0]}{i}@example.org" for word in words[:-1] for i in range(5)
    ]
    texts += [f"{word} @handle_{i}" for i in range(5) for word in words[i : i + 2]]
    texts += [f"{words[-1]} @unrelated", generate_text(0, 200)]
    actual = collect_pii_spans(spark, texts)
    assert actual == reference_pii_spans(texts)
    assert [len(spans) for spans in actual[-4:]] == [1, 1, 0, 0]


def test_frequent_word_next_to_many_seeds_is_rejected_as_pattern(spark):
    texts = [
        f"{word} {word}{i}@example.org"
        for word in ("the", "contact")
        for i in range(20)
    ]
    texts += ["the cat saw the dog " * 200, "the 2024-0001", "contact 2024-0002"]
    assert collect_masked_texts(spark, texts)[-2:] == [
        "the 2024-0001",
        "contact [IDENTIFIER]",
    ]


def test_validates_and_locates_matches_without_shuffle_or_python_udf(spark):
    mentions_df = find_mentions(
        make_documents(spark, ["total, 1234, 56, 78\n" * 20_000 + "a@example.org"])
    )
    assert row_multiset(mentions_df, "start", "before") == {(400_000, "56, 78"): 1}
    plan = mentions_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_high_confidence_patterns_discover_identifiers_across_iterations(
    session, request
):
    handles = [f"@handle_{i}" for i in range(8)]
    texts = [
        "ping: @stranger_1",
        "order 2024-0001",
        *[f"Reach me at user{i}@example.org" for i in range(90)],
        *[f"reach me at {handle}" for handle in handles],
        *[f"ping: {value}" for value in [*handles, "a@example.org", "b@example.org"]],
        *[f"order 2024-10{i:02}" for i in range(20)],
        *[f"order buyer{i}@example.org" for i in range(4)],
    ]
    masked_texts = collect_masked_texts(request.getfixturevalue(session), texts)
    assert masked_texts[:3] == [
        "ping: [IDENTIFIER]",
        "order 2024-0001",
        "Reach me at [EMAIL]",
    ]
    assert masked_texts.count("reach me at [IDENTIFIER]") == len(handles)


def test_masking_handles_overlaps_multibyte_characters_and_long_runs(spark):
    unchanged = [
        None,
        "",
        "version 3.1 of 2024",
        "7" * 200_000,
        "a" * 200_000 + "@",
        "1 " * 50_000,
    ]
    masked_by_input = {
        "﻿😀 a@b.cd﻿ é 10.0.0.1": "﻿😀 [EMAIL]﻿ é [IP]",
        "to root@10.0.0.1 now": "to [EMAIL] now",
        "+1 202 555 0101@example.org!": "[PHONE]!",
        "a@b.cd " * 3000: "[EMAIL] " * 3000,
    }
    assert collect_masked_texts(spark, [*unchanged, *masked_by_input]) == [
        *unchanged,
        *masked_by_input.values(),
    ]
