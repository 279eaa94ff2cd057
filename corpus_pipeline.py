"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py <data_dir> <output_dir>

Each stage's output is written as Parquet and read back as the next stage's input. A rerun with the same output
directory resumes after the last completed stage.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.line_dedup import dedup_lines
from tickloom.llm.mixing import mix_sources
from tickloom.llm.queries import TRAINING_MIXTURE, pack_for_training, read_documents
from tickloom.llm.repetition import drop_repetitive
from tickloom.session import build_session
from tickloom.sources.warehouse import Warehouse

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Limit mixing to one epoch so that upsampling does not reintroduce duplicates after deduplication.
MIXTURE = replace(TRAINING_MIXTURE, corpus_share=0.8, max_epochs=1)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than ten words, including null and empty texts."""
    return drop_repetitive(docs.select(COLUMNS))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by five or more documents and recompute `n_chars`. No rows are dropped."""
    return (
        dedup_lines(docs.select(COLUMNS))
        .withColumn("n_chars", length("text").cast("long"))
        .select(COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest `doc_id` in each cluster of exact and near-duplicates. Texts with no words are not clustered."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the corpus by word count using the training mixture weights. Texts with no words are dropped."""
    return mix_sources(docs.select(COLUMNS), MIXTURE).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1,024 tokens, returning one row per document piece with its IDs."""
    return pack_for_training(docs)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output under its stage name in `output_dir`.

    `output_dir` defaults to a new directory under `spark.checkpoint.dir`. Empty input produces an empty result.
    """
    warehouse = Warehouse.at(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        if warehouse.versions(name).current_path() is None:
            warehouse.replace(name, stage(spark, docs, sf_dir))
        docs = warehouse.read(name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where each stage stores its result")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
