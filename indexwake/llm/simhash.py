"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from indexwake.functions.sql import alias_expressions
from indexwake.llm.batches import map_texts
from indexwake.llm.documents import (
    ROW_KEY,
    TEXT_HASH_SQL,
    nest_documents,
    unnest_documents,
)
from indexwake.llm.gray_index import find_hamming_edges
from indexwake.operators.graph import connected_components
from indexwake.operators.lookup import Lookup, null_safe_join, join_lookup
from indexwake.scratch import scratch_table

SEED = 42

_SHINGLES_PER_STEP = 1 << 15
_KEY_COLUMNS = ("doc_id", f"{TEXT_HASH_SQL} AS text_hash")


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bits that are set in more than half of the text's XXH64 word shingle hashes.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms one shingle,
    and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and each text's :func:`simhash` as a long ``fingerprint``."""

    def fingerprint_batch(texts: list[bytes]) -> list[list[int]]:
        return [[simhash(text, shingle_words) for text in texts]]

    return map_texts(docs, fingerprint_batch, "fingerprint long", keep)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``distance``, and ``component_id``
    is the smallest id in the connected component. Texts with no words (including nulls) have
    fingerprint zero and are linked like any other. Null ids sort last. Long texts are hashed in
    full, duplicate rows are preserved, other columns are ignored, and empty input returns an empty
    result.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    return join_lookup(
        fingerprints,
        _find_group_representatives(fingerprints, distance),
        ["fingerprint"],
    ).selectExpr("doc_id", "fingerprint", "coalesce(leader_id, doc_id) AS component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    If several rows in a group share that id, exactly one is kept. Rows are returned unchanged, and
    columns may have any names.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words)
    is_representative = "doc_id <=> leader_id AND text_hash = leader_hash"
    duplicate_keys = join_lookup(
        fingerprints,
        _find_group_representatives(fingerprints, distance),
        ["fingerprint"],
        "inner",
    ).selectExpr(*ROW_KEY, f"IF({is_representative}, leader_rows, 0) AS tied_rows")
    nested_docs = nest_documents(docs, *_KEY_COLUMNS)
    duplicate_keys = Lookup.of(
        duplicate_keys.filter("tied_rows <> 1").distinct(), ties="sum(tied_rows)"
    )
    deduplicated = unnest_documents(
        duplicate_keys.attach_to(nested_docs, ROW_KEY, "left_anti")
    )
    if not duplicate_keys.metrics["ties"]:
        return deduplicated

    tied_keys = duplicate_keys.narrowed(lambda df: df.filter("tied_rows > 1"))
    tied_groups = tied_keys.attach_to(nested_docs, ROW_KEY, "left_semi").groupBy(
        *ROW_KEY
    )
    return deduplicated.union(
        unnest_documents(
            tied_groups.agg(
                *alias_expressions(document="min_by(document, md5(string(document)))")
            )
        )
    )


def _materialize_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    keyed_docs = docs.selectExpr(*_KEY_COLUMNS, "text")
    return scratch_table(fingerprint_documents(keyed_docs, shingle_words, ROW_KEY))


def _find_group_representatives(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Map each fingerprint in a multi-row group to that group's representative row."""
    distinct_fingerprints = scratch_table(
        fingerprints.groupBy("fingerprint", *ROW_KEY)
        .agg(*alias_expressions(copies="count(*)"))
        .groupBy("fingerprint")
        .agg(
            *alias_expressions(
                members="sum(copies)",
                leader="min(struct(doc_id IS NULL AS is_nameless, doc_id, text_hash, copies))",
            )
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, distance), "one", "other"
    )
    group_members = scratch_table(
        null_safe_join(distinct_fingerprints, components, {"fingerprint": "node"})
        .filter("members > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "leader", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = (
        group_members.groupBy("component")
        .agg(*alias_expressions(leader="min(leader)"))
        .selectExpr(
            "component",
            "leader.doc_id AS leader_id",
            "leader.text_hash AS leader_hash",
            "leader.copies AS leader_rows",
        )
    )
    return join_lookup(
        group_members.drop("leader"), representatives, ["component"]
    ).drop("component")
