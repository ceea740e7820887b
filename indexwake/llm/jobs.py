"""Predefined jobs that each run one operator with production settings on a directory of tables.

Jobs return counts and digests instead of texts and token ids, which makes runs cheap to compare.
They also set a small Arrow batch size if the session has none; operators never change the config.
"""

from pyspark.sql import DataFrame, SparkSession

from indexwake.llm.byte_bpe import ByteBpeTokenizer
from indexwake.llm.centroid_clustering import cluster_vectors
from indexwake.llm.documents import read_table
from indexwake.llm.host_rules import judge_documents
from indexwake.llm.line_dedup import deduplicate_lines
from indexwake.llm.mentions import CANDIDATE_KIND, SEED_KINDS
from indexwake.llm.packing import pack_documents
from indexwake.llm.personal_data import find_personal_data
from indexwake.llm.rule_ensemble import fit_rule_ensemble
from indexwake.llm.simhash import find_near_duplicate_groups
from indexwake.llm.substring_dedup import remove_repeats
from indexwake.llm.text_statistics import text_statistics
from indexwake.llm.token_counts import TokenCounter
from indexwake.llm.token_files import read_token_files, write_token_files
from indexwake.llm.tokenization import (
    ID_BYTES,
    DocumentTokenizer,
    resolve_tokenizer_path,
)
from indexwake.operators.lookup import join_lookup
from indexwake.scratch import scratch_folder, scratch_table
from indexwake.session import use_small_arrow_batches
from indexwake.sources.files import Location, join_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# Hold out a quarter of the documents; their labels are excluded from classifier training.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"
QUALITY_SCORE_THRESHOLD = 0.7


def host_quality_verdicts(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's rule statistics, smoothed host failure rate and ``kept`` flag."""
    return judge_documents(_read(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host_failure_rate",
        "host_rejected",
    )


def personal_data_spans(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's PII spans (``kind:start:end``), counts by kind and seed span digest."""

    def format_spans_sql(spans_sql: str) -> str:
        return f"array_join(transform({spans_sql}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def count_spans_sql(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"

    seed_spans_sql = f"filter(spans, span -> span.kind <> '{CANDIDATE_KIND}')"
    return find_personal_data(_read(spark, data_dir), keep=["doc_id"]).selectExpr(
        "document.doc_id",
        *map(count_spans_sql, SEED_KINDS),
        f"sha2({format_spans_sql(seed_spans_sql)}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
        count_spans_sql(CANDIDATE_KIND),
    )


def pack_for_training(
    docs: DataFrame, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Pack document pieces into sequences of 4,096 word-piece ids, with end-of-document id 2."""
    tokenizer = DocumentTokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=2
    )
    return pack_documents(docs, tokenizer, length=4096).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_for_training(_read(spark, data_dir), tokenizer_dir).drop("ids")


def simhash_components(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Return each document's SimHash of three-word shingles and component at Hamming distance 2."""
    groups = find_near_duplicate_groups(
        _read(spark, data_dir), shingle_words=3, distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: Location, tokenizer_dir: Location | None = None
) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    bpe = ByteBpeTokenizer(resolve_tokenizer_path(BYTE_RANKS, tokenizer_dir))
    return bpe.round_trip(_read(spark, data_dir)).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_substring_removal(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Remove repeated substrings of at least 200 bytes and return per-document statistics."""
    n_bytes_sql = "bigint(coalesce(octet_length(document.text), 0))"
    return remove_repeats(_read(spark, data_dir), min_bytes=200).selectExpr(
        "document.doc_id",
        f"{n_bytes_sql} AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Score every document with a rule ensemble trained on the labels outside the holdout set."""
    statistics = scratch_table(text_statistics(_read(spark, data_dir)))
    train_labels = _read(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    scored = statistics.withColumn(
        "score", fit_rule_ensemble(statistics, train_labels).score()
    )
    return scored.selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {QUALITY_SCORE_THRESHOLD}D) AS predicted",
    )


def common_line_removal(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Deduplicate long lines found in five or more documents and return per-document statistics."""
    return deduplicate_lines(_read(spark, data_dir), min_documents=5).selectExpr(
        "document.doc_id", "n_lines", "n_dropped", "sha2(kept_text, 256) AS kept_sha256"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: Location,
    output_dir: Location | None = None,
    tokenizer_dir: Location | None = None,
) -> DataFrame:
    """Write the corpus as range-coded token ids, with end-of-document id 1, and read it back.

    ``output_dir`` must not exist yet. If omitted, the files last only as long as the application.
    """
    tokenizer = DocumentTokenizer.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=1
    )
    output_path = output_dir or join_path(scratch_folder(spark, "corpus"), "tokens")
    write_token_files(_read(spark, data_dir), output_path, tokenizer)
    return read_token_files(spark, output_path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_counts(
    spark: SparkSession,
    data_dir: Location,
    tokenizer_dir: Location | None = None,
    limit: int = 1024,
) -> DataFrame:
    """Each document's number of byte-level BPE tokens, and whether that is over a ``limit``."""
    counter = TokenCounter.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    counts = counter.count(_read(spark, data_dir))
    return counts.selectExpr("*", f"n_tokens > {limit} AS over_limit")


def embedding_clusters(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Assign embeddings to eight clusters in ten iterations, adding inertia and centroid digests."""
    assignments, clusters = cluster_vectors(
        _read(spark, data_dir, "embeddings"), clusters=8, rounds=10, seed=3
    )
    digest_sql = "sha2(array_join(centroid, ','), 256) AS centroid_sha256"
    return join_lookup(
        assignments,
        clusters.selectExpr("cluster", "cluster_inertia", "inertia", digest_sql),
        ["cluster"],
    )


def _read(
    spark: SparkSession, data_dir: Location, table_name: str = "documents"
) -> DataFrame:
    use_small_arrow_batches(spark)
    return read_table(spark, data_dir, table_name)
