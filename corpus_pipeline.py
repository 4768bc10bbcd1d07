"""From raw documents to training shards: identify, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
returns the retained documents with their original columns. The last adds ``shard`` and ``slot``.

All stages process text without truncation, return empty output for empty input, and pass through
extra columns regardless of name. Nulls in columns that a stage does not read have no effect.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrisk.llm.decontamination import drop_contaminated
from panelrisk.llm.language import identify_language
from panelrisk.llm.mixing import mix_sources, repeat_rows
from panelrisk.llm.near_duplicates import drop_near_duplicates
from panelrisk.llm.recipe import (
    SHARDS,
    fit_language_model,
    record_bytes,
    source_weights,
    word_count,
)
from panelrisk.llm.sharding import assign_shards, write_shards
from panelrisk.llm.tables import pack_columns, unpack_columns
from panelrisk.operators.frames import stored
from panelrisk.session import build_session
from panelrisk.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or whose language cannot be identified confidently.

    This includes null and empty text, random letters, and ties between languages. Documents with a
    null ``lang`` are classified but not used for training. Duplicate rows get the same result.
    """
    identified_df = identify_language(
        pack_columns(docs, text=F.col("text")), fit_language_model(docs)
    )
    return unpack_columns(identified_df.filter("NOT rejected"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID in each cluster.

    Null IDs sort last, ties on ID are broken by content, and identical rows collapse to one. Null
    text is treated as empty, and text without words is deduplicated by exact match only.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    The threshold is inclusive. Null and empty text is kept, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that every source reaches its target word count.

    A null source forms its own group, and null or empty text counts as zero words. Duplicate rows
    are sampled individually, and ties are broken deterministically.
    """
    packed_df = pack_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=word_count()
    )
    return unpack_columns(
        repeat_rows(mix_sources(packed_df, source_weights(docs), "size"))
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the documents into shards of roughly equal byte size.

    Null text is sized as empty text. Every row gets a unique slot, including duplicates, and
    existing ``shard`` or ``slot`` columns are overwritten.
    """
    return assign_shards(docs, SHARDS, record_bytes())


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.tables), args.output)


if __name__ == "__main__":
    main()
