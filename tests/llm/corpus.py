"""Small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = [
    *"document host kept n_words fingerprint component_id leader_id owner surplus lines".split(),
    *"spans start end kind text_hash major minor ids score sequence_id kept_text wide".split(),
    *"decoded word pattern series number piece".split(),
    "a.dotted name",
]
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(COLLIDING_COLUMNS, pa.string()),
    }
)

BOILERPLATE = "Subscribe to our newsletter for more stories like this one"


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate words from random syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = (
        "an be cor dé el fin gu ha is jo ka lü mon ne or pa qui re sol ta".split()
    )
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, source) rows covering every edge case the operators support."""
    passage = generate_text(1, 70)
    long_text = generate_text(2, 1500)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two WORDS",
        "﻿😀 İstanbul ΟΔΟΣ J̌ane don't  I'LL x\x00y \x1c\x85 漢字 <|endoftext|>\n\n",
        generate_text(3, 12_000),
        "a" * 3000,
        "spam and eggs " * 200,
        "".join(f"{word}### " for word in generate_text(4).split()),
        f"😀 {generate_text(5)} ann@example.org, 10.0.0.1 and 4111 1111 1111 1111 or +1 (202) 555-0101.",
        *[long_text] * 3,
        *[f"{long_text} {generate_text(seed, 2)}" for seed in range(10, 14)],
        *[
            f"{generate_text(seed)} {passage} {generate_text(seed + 50)}"
            for seed in range(20, 24)
        ],
        *[
            f"{generate_text(seed)}\n {BOILERPLATE}\r\n\n{BOILERPLATE.upper()}"
            for seed in range(30, 36)
        ],
        BOILERPLATE,
        *[generate_text(seed, 30 + seed) for seed in range(100, 120)],
    ]
    sources = ["a.example", "b.example", None]
    rows = [(i * 37 - 40, text, sources[i % 3]) for i, text in enumerate(texts)]
    duplicate_row = (
        5000,
        f"{generate_text(6)}\n{BOILERPLATE}\nbob@example.org",
        "a.example",
    )
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (6000, generate_text(7), "a.example"),
        (6000, f"{generate_text(8)} {passage} eve@example.org", "b.example"),
        (None, f"{generate_text(9)}\n{BOILERPLATE}", None),
        (None, long_text, "a.example"),
    ]


def write_corpus(output_dir: Path, rows: list[tuple]) -> str:
    """Write ``documents`` as two Parquet files, and ``labels`` marking longer texts as good."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source,
            "n_chars": text and len(text) or None,
        }
        | dict.fromkeys(COLLIDING_COLUMNS, "mine")
        for doc_id, text, source in rows
    ]
    (output_dir / "documents.parquet").mkdir()
    for part in range(2):
        table = pa.Table.from_pylist(records[part::2], SCHEMA)
        pq.write_table(table, output_dir / "documents.parquet" / f"{part}.parquet")
    quality_labels = [
        None if text is None else int(len(text) > 100) for _, text, _ in rows
    ]
    labels = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "quality": pa.array(quality_labels, pa.int32()),
    }
    pq.write_table(pa.table(labels), output_dir / "labels.parquet")
    return str(output_dir)


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    """Read the documents as (doc_id, text) pairs, replacing null texts with empty strings."""
    rows = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=["doc_id", "text"]
    ).to_pylist()
    return [(row["doc_id"], row["text"] or "") for row in rows]


def make_documents(spark, texts, sources=None):
    """Create a documents DataFrame with sequential IDs starting at zero."""
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def row_multiset(df, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
