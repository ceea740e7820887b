"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. Handling of nulls, duplicate rows and empty tables is
documented on each stage's operator in :mod:`indexwake.llm`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from indexwake.llm.documents import read_table
from indexwake.llm.host_rules import drop_rejected
from indexwake.llm.jobs import pack_for_training
from indexwake.llm.line_dedup import drop_common_lines
from indexwake.llm.personal_data import mask_personal_data
from indexwake.llm.simhash import drop_near_duplicates
from indexwake.scratch import release_scratch_tables, scratch_scope, scratch_table
from indexwake.session import build_session, use_small_arrow_batches


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail document- or source-level quality rules, including null or empty ones."""
    use_small_arrow_batches(spark)
    return drop_rejected(docs, host="source")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in at least five documents. No rows are dropped."""
    use_small_arrow_batches(spark)
    return drop_common_lines(docs, min_documents=5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Texts with no words form a single cluster."""
    use_small_arrow_batches(spark)
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. No rows are dropped."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return each chunk with its token IDs and position in a sequence."""
    use_small_arrow_batches(spark)
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet on shared storage.

    A stage's scratch tables are released as soon as its result is written.
    """
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as working_tables:
            stage_output = stage(spark, docs, sf_dir)
        stage_input = docs
        docs = scratch_table(stage_output)
        release_scratch_tables(*working_tables, stage_input)
    return docs


def main() -> None:
    """Run the pipeline under ``spark-submit`` and save its result."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
