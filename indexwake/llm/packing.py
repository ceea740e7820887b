"""Pack tokenized documents into training sequences with online, bounded-space best-fit bin packing.

Each partition keeps a fixed number of windows (bins) open. A piece goes into the fullest window it
fits in; if it fits in none, the fullest window is closed and a new one is opened. Windows still open
at the end of a partition are repacked together with the leftovers of a few other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from indexwake.functions.sql import alias_expressions
from indexwake.llm.batches import split_batches_by_bytes
from indexwake.llm.documents import TEXT_BYTES_SQL, concat_binary
from indexwake.llm.tokenization import ID_BYTES, DocumentTokenizer
from indexwake.scratch import scratch_table

_PARTITIONS_PER_MERGE = 8

# A sequence id has the partition id in its high bits and a per-partition counter in its low bits.
_NUMBER_BITS = 31
_MERGED_FLAG = 1 << 62

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens")
_PACKED_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_NUMERIC_COLUMNS, pa.int64()),
        "ids": pa.binary(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "is_leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    """A slice of ``length`` token ids from a document, beginning at token offset ``start``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass
class Window:
    """A sequence being packed, with ``room`` tokens of remaining capacity."""

    room: int
    pieces: list[Piece] = field(default_factory=list)


class BestFitPacker:
    """Best-fit packer with at most ``limit`` open windows of ``length`` tokens, fullest first."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.open: list[Window] = []

    def place(self, piece: Piece) -> list[Window]:
        """Add the piece to the best-fitting window and return any window closed as a result."""
        by_room = attrgetter("room")
        best_index = bisect_left(self.open, piece.length, key=by_room)
        window = (
            self.open.pop(best_index)
            if best_index < len(self.open)
            else Window(self.length)
        )
        window.pieces.append(piece)
        window.room -= piece.length
        if not window.room:
            return [window]
        closed = [self.open.pop(0)] if len(self.open) == self.limit else []
        insort(self.open, window, key=by_room)
        return closed


def pack_documents(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    length: int = 4096,
    open_windows: int = 64,
) -> DataFrame:
    """Pack documents and return one row per :class:`Piece`, with its ``sequence_id`` and ``offset``.

    Only documents longer than a sequence are split, at multiples of ``length``. Every token belongs
    to exactly one piece, and the pieces of a sequence are contiguous. Which documents share a
    sequence depends on the input partitioning.

    Null or empty text produces one piece containing the end token. Duplicate rows are each packed,
    and a null ``doc_id`` is passed through. Ties between equally full windows go to the least
    recently updated one. Other columns are ignored, and empty input returns an empty result.
    """
    if length < 1 or open_windows < 1:
        raise ValueError(
            "The sequence length and the number of open windows must be positive"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.load()
        packer = BestFitPacker(length, open_windows)
        sequence_ids = count(TaskContext.get().partitionId() << _NUMBER_BITS)
        for batch in split_batches_by_bytes(batches, "text"):
            closed = []
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())
            ):
                for piece in _split_document(doc_id, ids, length):
                    closed += packer.place(piece)
            yield _windows_to_record_batch(closed, sequence_ids)
        yield _windows_to_record_batch(packer.open, sequence_ids, is_leftover=True)

    def repack_leftovers(key: tuple, leftovers: pa.Table) -> pa.Table:
        pieces = [Piece(**row) for row in leftovers.select(Piece._fields).to_pylist()]
        pieces.sort(key=lambda piece: (-piece.length, str(piece.doc_id), *piece[1:]))
        packer = BestFitPacker(length, _PARTITIONS_PER_MERGE * open_windows)
        closed = [window for piece in pieces for window in packer.place(piece)]
        sequence_ids = count(_MERGED_FLAG + (key[0].as_py() << _NUMBER_BITS))
        return pa.table(_windows_to_record_batch(closed + packer.open, sequence_ids))

    schema = from_arrow_schema(_PACKED_PIECE_SCHEMA)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES_SQL} AS text")
    # Materialize so that closed and leftover windows always come from the same task attempt.
    packed = scratch_table(texts.mapInArrow(pack_partition, schema))
    merge_group = f"shiftright(sequence_id, {_NUMBER_BITS}) DIV {_PARTITIONS_PER_MERGE}"
    repacked = (
        packed.where("is_leftover")
        .selectExpr(*Piece._fields, f"{merge_group} AS merge_group")
        .groupBy("merge_group")
        .applyInArrow(repack_leftovers, schema)
    )
    return packed.where("NOT is_leftover").unionByName(repacked).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, padded ``ids`` and piece ``offsets``.

    A sequence is padded to ``length``, unless its own length is a power of two.
    """
    pad_hex = pad_id.to_bytes(ID_BYTES, "little").hex()
    padded_bytes = f"{ID_BYTES} * IF(bit_count(n_tokens) = 1, n_tokens, {length})"
    return (
        pieces.selectExpr("sequence_id", "length", "struct(offset, ids) AS piece")
        .groupBy("sequence_id")
        .agg(
            *alias_expressions(
                n_tokens="sum(length)", pieces="sort_array(collect_list(piece))"
            )
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concat_binary('pieces.ids')}, int({padded_bytes}), X'{pad_hex}') AS ids",
            "pieces.offset AS offsets",
        )
    )


def _split_document(doc_id: int | None, ids: bytes, length: int) -> Iterator[Piece]:
    num_tokens = len(ids) // ID_BYTES
    for start in range(0, num_tokens, length):
        piece_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
        yield Piece(doc_id, start, len(piece_ids) // ID_BYTES, num_tokens, piece_ids)


def _windows_to_record_batch(
    windows: list[Window], sequence_ids: Iterator[int], is_leftover: bool = False
) -> pa.RecordBatch:
    rows = []
    for window, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, sequence_id, offset, is_leftover))
            offset += piece.length
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(_PACKED_PIECE_SCHEMA))
    )
