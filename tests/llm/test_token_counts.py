import json
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from indexwake.llm import jobs, prefix_scan, token_transducer
from indexwake.llm.documents import read_table
from indexwake.llm.token_counts import TokenCounter
from indexwake.llm.token_transducer import Transducer
from indexwake.llm.tokenization import resolve_tokenizer_path
from tests.builders import tuples
from tests.llm.corpus import row_multiset, make_documents, generate_text, read_texts

# Fragments that require lookahead in the split pattern, special token matching or BPE merges.
EDGE_CASE_FRAGMENTS = [
    *" \n\t'sltrevmda1!<|>-\xa0\x1c\x85é漢😀\u088f",
    "<|endoftext|>",
    "<|endof",
    "  ",
    "'ll",
]
EDGE_CASE_FRAGMENTS += ["the", "aaaa", "----"]


@pytest.fixture(scope="module")
def definition() -> str:
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def counted(definition):
    reference_tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


def test_transducer_matches_reference_despite_cache_eviction(definition, counted):
    transducer = Transducer(definition, capacity=5_000)
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(10_000)
    ]
    texts += [
        f"a{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in range(0xE000, 0x34000, 41)
    ]
    texts += [char * length for char in "a0.-= \n" for length in range(140)]
    assert [transducer.count(text.encode()) for text in texts] == list(
        map(counted, texts)
    )
    # These byte sequences are intentionally invalid UTF-8.
    for invalid_utf8 in (
        b"\xff",
        b"a\xc3",
        b"\xe6\xbc \xf0\x9f\x98",
        b"\x80\xed\xa0\x80x",
    ):
        assert transducer.count(invalid_utf8) == counted(
            invalid_utf8.decode(errors="replace")
        )


@pytest.mark.parametrize(
    "capacity, recent_bits", [(10**6, 20), (10**6, 4), (3_000, 12)]
)
def test_batch_counts_match_reference_with_slot_collisions_and_full_table(
    definition, counted, monkeypatch, capacity, recent_bits
):
    monkeypatch.setattr(token_transducer, "_RECENT_BITS", recent_bits)
    transducer = Transducer(definition, capacity)
    rng = random.Random(recent_bits)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 400)))
        for _ in range(300)
    ]
    texts += [
        "",
        generate_text(1, 3_000),
        "",
        "漢" * 900,
        "a" * 129 + " ",
        "a" * 129 + "   's",
        "",
    ]
    for batch in (texts, texts[::-1], [""], []):
        assert transducer.count_all([text.encode() for text in batch]) == list(
            map(counted, batch)
        )


def test_lane_start_state_is_independent_of_prefix(definition):
    transducer = Transducer(definition)
    # The last two prefixes are intentionally invalid UTF-8.
    prefixes = [
        *(fragment.encode() for fragment in EDGE_CASE_FRAGMENTS),
        b"<|endoftext|",
        b"\xe6\xbc",
        b"\xff",
    ]
    inputs = [
        prefix + bytes([printable]) + b" "
        for prefix in prefixes
        for printable in range(33, 127)
    ]
    assert len({transducer.run(Transducer.START, data)[0] for data in inputs}) == 1


@pytest.mark.parametrize("seed", range(5))
def test_compiles_arbitrary_merge_lists_with_unreachable_tokens(definition, seed):
    config = json.loads(definition)
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 30:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            tokens.append(left + right)
            merges.append([left, right])
    alphabet = [token for token in config["model"]["vocab"] if len(token) == 1]
    vocabulary = {
        token: token_id for token_id, token in enumerate(alphabet + tokens[2:])
    }
    config["model"] |= {"vocab": vocabulary, "merges": merges}
    synthetic_definition = json.dumps(config | {"added_tokens": []})

    reference_tokenizer = Tokenizer.from_str(synthetic_definition)
    transducer = Transducer(synthetic_definition)
    for _ in range(500):
        text = "".join(rng.choices(tokens, k=6))
        assert transducer.count(text.encode()) == len(reference_tokenizer.encode(text))


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        TokenCounter.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))


@pytest.mark.parametrize("corpus", ["odd_corpus", "empty_corpus", "small_market"])
def test_job_matches_reference_tokenizer(spark, corpus, counted, request):
    corpus_dir = request.getfixturevalue(corpus)
    assert row_multiset(jobs.token_counts(spark, corpus_dir)) == Counter(
        (doc_id, len(text.encode()), n_tokens := counted(text), n_tokens > 1024)
        for doc_id, text in read_texts(corpus_dir)
    )


@pytest.mark.parametrize("session, lookbehind", [("spark", 0), ("strained", 256)])
def test_chunking_preserves_counts_with_and_without_lookbehind(
    session, lookbehind, request, odd_corpus, definition, counted
):
    docs_df = read_table(request.getfixturevalue(session), odd_corpus).selectExpr(
        "*", "0 AS n_tokens"
    )
    counts_df = TokenCounter(definition, 301, lookbehind).count(
        docs_df, keep=docs_df.columns
    )
    assert counts_df.columns == [*docs_df.columns[:-1], "n_bytes", "n_tokens"]
    assert row_multiset(counts_df, "doc_id", "document", "n_tokens") == Counter(
        (doc_id, "mine", counted(text)) for doc_id, text in read_texts(odd_corpus)
    )


@pytest.mark.parametrize(
    "text",
    [
        "x" + "a" * 9_000,
        "-" * 9_000,
        "".join(random.Random(1).choices(EDGE_CASE_FRAGMENTS, k=4_000)),
    ],
    ids=["letters", "dashes", "awkward"],
)
def test_running_counts_match_reference_even_when_word_spans_chunks(
    spark, definition, counted, monkeypatch, text
):
    monkeypatch.setattr(prefix_scan, "BLOCK_ITEMS", 4)
    running_counts_df = TokenCounter(definition, 301).running_counts(
        make_documents(spark, [text, text])
    )
    data = text.encode()
    prefixes = [
        data[: start + 301].decode(errors="replace")
        for start in range(0, len(data), 301)
    ]
    assert tuples(running_counts_df, "chunk", "n_tokens") == list(
        enumerate(map(counted, prefixes))
    )


def test_counts_multi_megabyte_text_without_truncation(spark, definition, counted):
    text = f"{generate_text(0, 50_000)}\n" * 8
    counts_df = TokenCounter(definition).count(make_documents(spark, [text, None]))
    assert tuples(counts_df, "n_tokens") == [(0,), (counted(text),)]
