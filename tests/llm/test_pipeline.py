"""Tests for the corpus pipeline. All addresses in the test data are synthetic."""

import pytest

import corpus_pipeline
from indexwake.llm import jobs
from indexwake.llm.documents import read_table
from indexwake.llm.tokenization import pack_ids
from tests.llm.corpus import (
    BOILERPLATE,
    COLLIDING_COLUMNS,
    edge_case_documents,
    generate_text,
    write_corpus,
)
from tests.llm.test_tokens import reference_token_ids


def packed_ids(spark, corpus_dir: str) -> dict[int | None, bytes]:
    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        ids_by_doc[piece.doc_id] = ids_by_doc.get(piece.doc_id, b"") + piece.ids
    return ids_by_doc


def test_packed_sequences_reflect_every_stage(spark, tmp_path):
    texts = {
        1: "too short",
        2: None,
        3: generate_text(3, 2000),
        4: generate_text(3, 2000) + " indeed",
        5: f"{generate_text(5)} ann@example.org",
        **{
            doc_id: f"{generate_text(doc_id)}\n{BOILERPLATE}"
            for doc_id in range(10, 15)
        },
        20: generate_text(10),
    }
    corpus_dir = write_corpus(tmp_path, [(*row, "a.example") for row in texts.items()])
    ids_by_doc = packed_ids(spark, corpus_dir)

    expected_texts = {3: texts[3], 5: f"{generate_text(5)} [EMAIL]", 14: texts[14]}
    expected_texts |= {doc_id: generate_text(doc_id) for doc_id in range(10, 14)}
    assert ids_by_doc == {
        doc_id: pack_ids(reference_token_ids(text))
        for doc_id, text in expected_texts.items()
    }


def test_pipeline_handles_edge_cases_and_multi_megabyte_text(spark, tmp_path):
    long_text = "\n".join(generate_text(seed, 1_000) for seed in range(1_000, 1_600))
    rows = [
        *edge_case_documents(),
        (7_000, f"{long_text} ann@example.org", "a.example"),
    ]
    ids_by_doc = packed_ids(spark, write_corpus(tmp_path, rows))

    assert len(long_text) > 3_000_000 and ids_by_doc[7_000] == pack_ids(
        reference_token_ids(f"{long_text} [EMAIL]")
    )
    clean_texts = {generate_text(seed, 30 + seed) for seed in range(100, 120)}
    for doc_id, text, _ in rows:
        if text in clean_texts:
            assert ids_by_doc[doc_id] == pack_ids(reference_token_ids(text))
        elif len((text or "").split()) < 15:
            assert doc_id not in ids_by_doc
    assert ids_by_doc[5_000] == pack_ids(
        reference_token_ids(f"{generate_text(6)}\n{BOILERPLATE}\n[EMAIL]")
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stages_preserve_schema_of_edge_case_documents(spark, odd_corpus, stage):
    docs_df = read_table(spark, odd_corpus)
    result_df = stage(spark, docs_df, odd_corpus)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert len(rows) > 30
    assert all(row[column] == "mine" for row in rows for column in COLLIDING_COLUMNS)
    assert all((row.n_chars or 0) == len(row.text or "") for row in rows)


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.host_quality_verdicts,
        jobs.personal_data_spans,
        jobs.packed_pieces,
        jobs.simhash_components,
        jobs.common_line_removal,
        jobs.byte_bpe_round_trip,
        jobs.repeated_substring_removal,
        jobs.quality_scores,
        jobs.token_file_round_trip,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert result_df.columns[0] == "doc_id"
    assert not result_df.collect()
