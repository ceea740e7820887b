"""Write and read a tokenized corpus as range-coded blocks.

Files are Parquet with one row per block, which provides atomic writes and parallel reads on any
file system. Each row holds the block's sort key (``part``, then ``number``), its documents'
``doc_ids`` and ``lengths``, their total length ``n_ids``, and the ``block`` encoded by
:mod:`.range_coder`.
"""

import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from indexwake.errors import DataQualityError
from indexwake.llm.batches import split_batches_by_bytes
from indexwake.llm.documents import TEXT_BYTES_SQL
from indexwake.llm.range_coder import decode_block, encode_block
from indexwake.llm.tokenization import ID_BYTES, ID_TYPE, DocumentTokenizer
from indexwake.operators.lookup import join_lookup
from indexwake.operators.ordered import OrderedGroups
from indexwake.sources.files import LARGE_ROW_OPTIONS, Location, escape_glob, load

_BLOCK_KEY = ["part", "number"]
_BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "number": pa.int32(),
        "n_ids": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "block": pa.binary(),
    }
)

TokenizedDocument = tuple[int | None, bytes]


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer: DocumentTokenizer,
    tokens_per_block: int = 1 << 21,
) -> None:
    """Write each document's token ids to a new ``folder``, in ascending ``doc_id`` order.

    A block holds whole documents and is flushed once it reaches ``tokens_per_block`` tokens, so a
    very long text produces a larger block. A null or empty text is stored as just the end token.
    Null document ids sort first, ties are broken by text hash, and duplicate rows are preserved.
    Other columns are ignored. Empty input produces a folder with no blocks.
    """

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.load()
        partition_id = TaskContext.get().partitionId()
        documents = chain.from_iterable(
            zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist()))
            for batch in split_batches_by_bytes(batches, "text")
        )
        for block_index, (doc_ids, lengths, token_ids) in enumerate(
            _group_into_blocks(documents, tokens_per_block)
        ):
            row = (
                partition_id,
                block_index,
                len(token_ids),
                doc_ids,
                lengths,
                encode_block(token_ids),
            )
            yield pa.record_batch([[value] for value in row], schema=_BLOCK_SCHEMA)

    sort_keys = [col("doc_id"), xxhash64("text")]
    # The order of identical rows does not matter, so salt with the source partition to reduce skew.
    blocks = (
        docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT_BYTES_SQL} AS text")
        .withColumn("lane", spark_partition_id())
        .repartitionByRange(*sort_keys, "lane")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(compress_partition, from_arrow_schema(_BLOCK_SCHEMA))
    )
    blocks.write.options(**LARGE_ROW_OPTIONS).parquet(os.fspath(folder))


def read_token_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens`` and packed ``ids``.

    Blocks are decoded independently. A checksum mismatch in any block fails the job.
    """
    reader = spark.read.format("parquet").schema(from_arrow_schema(_BLOCK_SCHEMA))
    blocks = load(reader, escape_glob(os.fspath(folder)), "token files")
    block_offsets = (
        OrderedGroups.by_range(blocks.select(*_BLOCK_KEY, "n_ids"), [], _BLOCK_KEY)
        .running(sums={"ids_so_far": "n_ids"})
        .selectExpr(*_BLOCK_KEY, "ids_so_far - n_ids AS start")
    )
    return (
        join_lookup(blocks, block_offsets, _BLOCK_KEY)
        .select("start", "doc_ids", "lengths", "block")
        .mapInArrow(_decompress, "doc_id long, start long, n_tokens long, ids binary")
    )


def _group_into_blocks(
    documents: Iterable[TokenizedDocument], tokens_per_block: int
) -> Iterator[tuple[list, list[int], np.ndarray]]:
    """Yield the ``doc_id`` values, document lengths and token ids of each block."""
    doc_ids, lengths, packed_ids = [], [], bytearray()
    for doc_id, token_ids in documents:
        doc_ids.append(doc_id)
        lengths.append(len(token_ids) // ID_BYTES)
        packed_ids += token_ids
        if len(packed_ids) >= tokens_per_block * ID_BYTES:
            yield doc_ids, lengths, np.frombuffer(packed_ids, ID_TYPE)
            doc_ids, lengths, packed_ids = [], [], bytearray()
    if doc_ids:
        yield doc_ids, lengths, np.frombuffer(packed_ids, ID_TYPE)


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            token_ids = decode_block(block.as_py())
            offsets = np.r_[0, np.cumsum(lengths.values.to_numpy())]
            if offsets[-1] != len(token_ids):
                raise DataQualityError(
                    "The documents of a block do not add up to its token ids"
                )
            packed_ids = pa.array(
                [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(token_ids, offsets[1:-1])
                ],
                pa.binary(),
            )
            yield pa.record_batch(
                [
                    doc_ids.values,
                    start.as_py() + offsets[:-1],
                    lengths.values,
                    packed_ids,
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )
