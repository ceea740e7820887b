"""Data skew tests on a corpus dominated by one duplicated row. The email address is synthetic."""

import re
from collections import Counter

import pytest

from indexwake import limits
from indexwake.llm import jobs
from indexwake.llm.line_dedup import deduplicate_lines
from indexwake.llm.personal_data import find_personal_data
from indexwake.llm.substring_dedup import remove_repeats
from indexwake.llm.token_files import read_token_files, write_token_files
from indexwake.llm.tokenization import DocumentTokenizer, resolve_tokenizer_path
from indexwake.scratch import checkpoint, scratch_table
from tests.llm.corpus import BOILERPLATE, row_multiset, generate_text

COPIES = 400
REPEATED = f"{generate_text(0, 60)} ann@example.org"
DISTINCT_TEXTS = {
    doc_id: f"{generate_text(doc_id, 60)}\n{BOILERPLATE}" for doc_id in range(1, 201)
}


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with broadcast joins and AQE, including its skew handling, disabled."""
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES_KEY, "-1")
    session.conf.set(limits.ROWS_PER_TASK_KEY, "100")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "6")
    return session


@pytest.fixture(scope="module")
def lopsided(unaided):
    rows = [(None, REPEATED)] * COPIES + list(DISTINCT_TEXTS.items())
    return checkpoint(
        unaided.createDataFrame(rows, "doc_id long, text string").repartition(8)
    )


@pytest.fixture
def only_the_hot_key_is_broadcast(unaided):
    unaided.conf.set(limits.BROADCAST_BYTES_KEY, "32")
    yield
    unaided.conf.set(limits.BROADCAST_BYTES_KEY, "-1")


def shuffled_columns(df, capsys) -> Counter:
    df.explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs
    return Counter(re.findall(r"(\w+)#", "".join(exchange_inputs)))


def test_duplicate_rows_are_distributed_across_token_blocks(
    unaided, lopsided, tmp_path
):
    tokenizer = DocumentTokenizer.from_file(
        resolve_tokenizer_path(jobs.WORD_TOKENIZER), end_id=1
    )
    output_dir = str(tmp_path / "tokens")
    write_token_files(lopsided, output_dir, tokenizer)
    assert (
        unaided.read.parquet(output_dir).selectExpr("max(size(doc_ids))").first()[0]
        < COPIES / 2
    )

    stored_rows = read_token_files(unaided, output_dir).orderBy("start").collect()
    assert [row.doc_id for row in stored_rows] == [None] * COPIES + list(DISTINCT_TEXTS)
    assert [row.start for row in stored_rows] == [
        0,
        *(row.start + row.n_tokens for row in stored_rows[:-1]),
    ]


def test_duplicate_rows_emit_each_segment_once(lopsided, monkeypatch):
    segment_counts = Counter()

    def scratch_table_spy(df):
        scratch_df = scratch_table(df)
        if "text" in scratch_df.columns:
            segment_counts.update(row_multiset(scratch_df, "anchor", "digest"))
        return scratch_df

    monkeypatch.setattr(
        "indexwake.llm.substring_dedup.scratch_table", scratch_table_spy
    )
    actual = row_multiset(remove_repeats(lopsided), "document.doc_id", "kept")
    unchanged = Counter(
        (doc_id, text.encode()) for doc_id, text in DISTINCT_TEXTS.items()
    )
    assert actual == unchanged + Counter({(None, b""): COPIES})
    assert set(segment_counts.values()) == {1}


def test_pii_detection_does_not_shuffle_text(lopsided, capsys):
    pii_df = find_personal_data(lopsided, keep=["doc_id"])
    span_counts = row_multiset(pii_df.selectExpr("document.doc_id", "size(spans)"))
    assert span_counts == Counter({(None, 1): COPIES}) + Counter(
        (doc_id, 0) for doc_id in DISTINCT_TEXTS
    )
    assert pii_df.schema["document"].dataType.names == ["doc_id"]
    assert "text" not in shuffled_columns(pii_df, capsys)


@pytest.mark.usefixtures("only_the_hot_key_is_broadcast")
@pytest.mark.parametrize("operator", [deduplicate_lines, remove_repeats])
def test_final_join_shuffles_text_only_inside_document_struct(
    lopsided, capsys, operator
):
    shuffle_counts = shuffled_columns(operator(lopsided), capsys)
    assert shuffle_counts["document"] == 1 and "text" not in shuffle_counts
