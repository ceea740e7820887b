"""Counting a text's byte-level BPE tokens without making them, by running a transducer over it.

A text of one chunk is run where it is read. A longer one is cut at fixed offsets, whatever they
fall into, and its chunks are spread over the cluster. Each gives a map from the state in which it
is entered to the state in which it is left and the tokens emitted, and a prefix scan composes them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

from pyspark.sql import DataFrame

from indexwake.functions.sql import alias_expressions, quoted
from indexwake.llm.batches import map_texts, cache_per_worker
from indexwake.llm.documents import (
    nest_documents,
    get_passthrough_columns,
    bind_variables,
)
from indexwake.llm.prefix_scan import prefix_scan
from indexwake.llm.token_transducer import Transducer, parse_tokenizer_config
from indexwake.operators.lookup import Lookup
from indexwake.scratch import checkpoint, materialize_with_metrics
from indexwake.sources.files import Location

_COUNT_COLUMNS = ("n_bytes", "n_tokens")
_STATE_MAP_TYPE = (
    "array<struct<entry: binary, exit: binary, tokens: long, closing: long>>"
)
_TEXT_KEY_SQL = "sha2(text, 256)"


@dataclass(frozen=True)
class TokenCounter:
    """Token counter matching the ``tokenizers`` library, without insertion, truncation or padding.

    A special token appearing in a text counts as one token. Null or empty texts have zero tokens,
    and invalid UTF-8 is decoded as U+FFFD. Each input row produces one output row covering its full
    text, regardless of its id or any duplicates. Empty input produces empty output. Result columns
    replace passthrough columns of the same name.

    Attributes:
        definition: Contents of a ``tokenizer.json``, serialized with the tasks.
        chunk_bytes: Number of bytes covered by one step of the scan.
        lookbehind_bytes: Number of preceding bytes used to find a chunk's possible entry states.
    """

    definition: str
    chunk_bytes: int = 1 << 16
    lookbehind_bytes: int = 256

    def __post_init__(self):
        parse_tokenizer_config(self.definition)
        if not 0 <= self.lookbehind_bytes < self.chunk_bytes:
            raise ValueError("A chunk must be longer than its lookbehind")

    @classmethod
    def from_file(cls, path: Location, **size_options: int) -> Self:
        """Load a ``tokenizer.json``. The file does not need to exist on the executors."""
        return cls(Path(path).read_text(encoding="utf-8"), **size_options)

    def count(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns with each text's ``n_bytes`` and ``n_tokens``.

        Only chunks of long texts are shuffled, once per distinct text. If a text enters a chunk in
        a state that the lookbehind did not predict, it is counted without chunking as a fallback.
        """
        totals = Lookup.of(
            self.running_counts(docs)
            .groupBy("text_sha256")
            .agg(*alias_expressions(n_tokens="max_by(n_tokens, chunk)")),
            unsettled="count_if(n_tokens IS NULL)",
        )
        counts = self._in_one_piece(docs.filter(f"({self._is_long}) IS NOT TRUE"), keep)
        if not totals.row_count:
            return counts

        keep = get_passthrough_columns(keep, _COUNT_COLUMNS)
        passthrough_columns = [f"document.{quoted(name)}" for name in keep]
        metadata_exprs = [
            f"{_TEXT_KEY_SQL} AS text_sha256",
            "bigint(octet_length(text)) AS n_bytes",
        ]
        long_docs = nest_documents(
            docs.filter(self._is_long), "text", *metadata_exprs, keep=keep
        )
        long_docs = totals.attach_to(long_docs, ["text_sha256"])
        if totals.metrics["unsettled"]:
            fallback_counts = self._in_one_piece(
                long_docs.filter("n_tokens IS NULL"), ["document"]
            )
            counts = counts.union(
                fallback_counts.select(*passthrough_columns, *_COUNT_COLUMNS)
            )
        return counts.union(
            long_docs.filter("n_tokens IS NOT NULL").select(
                *passthrough_columns, *_COUNT_COLUMNS
            )
        )

    def running_counts(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens`` for each distinct long text as if truncated after each ``chunk``.

        Counts are null starting at the first chunk whose entry state is missing from its state map.
        """
        chunk_size = self.chunk_bytes
        lookbehind = self.lookbehind_bytes

        def compute_state_maps(payloads: list[bytes]) -> list[list]:
            # Payload layout: a flag byte, the lookbehind (only if the flag is set), then the chunk.
            offsets = [1 + payload[0] * lookbehind for payload in payloads]
            state_map = self._transducer().state_map
            return [
                [
                    state_map(payload[1:offset], payload[offset:])
                    for payload, offset in zip(payloads, offsets)
                ]
            ]

        first_chunk_sql = f"concat(X'00', substring(data, 1, {chunk_size}))"
        later_chunk_sql = f"concat(X'01', substring(data, start + 1 - {lookbehind}, {lookbehind + chunk_size}))"
        starts_sql = f"sequence(0, length(data) - 1, {chunk_size})"
        payloads_sql = f"transform({starts_sql}, start -> IF(start = 0, {first_chunk_sql}, {later_chunk_sql}))"
        chunks = (
            docs.filter(self._is_long)
            .selectExpr(f"{_TEXT_KEY_SQL} AS series", "text")
            .selectExpr(
                "series",
                f"posexplode({bind_variables(payloads_sql, data='binary(text)')})",
            )
            .toDF("series", "number", "piece")
            .distinct()
        )
        state_maps = map_texts(
            chunks,
            compute_state_maps,
            f"value {_STATE_MAP_TYPE}",
            ["series", "number"],
            "piece",
        )
        state_maps, metrics = materialize_with_metrics(
            checkpoint, state_maps, longest="coalesce(max(number) + 1, 0)"
        )
        return prefix_scan(
            state_maps, _compose_state_maps, metrics["longest"]
        ).selectExpr(
            "series AS text_sha256",
            "number AS chunk",
            "get(value, 0).tokens + get(value, 0).closing AS n_tokens",
        )

    @property
    def _is_long(self) -> str:
        return f"octet_length(text) > {self.chunk_bytes}"

    def _in_one_piece(self, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
        def count_batch(texts: list[bytes]) -> list[list[int]]:
            return [list(map(len, texts)), self._transducer().count_all(texts)]

        return map_texts(docs, count_batch, "n_bytes long, n_tokens long", keep)

    def _transducer(self) -> Transducer:
        return cache_per_worker(
            ("transducer", self.definition), lambda: Transducer(self.definition)
        )


def _compose_state_maps(earlier: str, later: str) -> str:
    """Build SQL that composes the state maps of two consecutive spans of text."""
    composed_sql = "struct(a.entry, b.exit, a.tokens + b.tokens AS tokens, b.closing)"
    matches_sql = (
        f"transform(filter({later}, b -> b.entry = a.exit), b -> {composed_sql})"
    )
    return f"flatten(transform({earlier}, a -> {matches_sql}))"
