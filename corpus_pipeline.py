"""Turn raw documents into packed training sequences: ``python corpus_pipeline.py SOURCE OUTPUT``.

Quality and toxicity filters run first, so deduplication never keeps a document that is filtered out later. Exact
deduplication runs before near deduplication because it is cheaper. Each stage's output is written to Parquet and read
back, so losing an executor never recomputes an earlier stage, and the stage's intermediate tables are then released.

Every stage takes the session, the previous stage's output, and the source directory, whose labelled documents
are used to train the two classifiers. All stages but the last preserve the input columns, regardless of their names,
and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm import jobs
from tabwright.llm.exact_dedup import drop_exact_duplicates
from tabwright.llm.near_dedup import drop_near_duplicates
from tabwright.llm.quality import drop_low_quality
from tabwright.llm.toxicity import drop_toxic
from tabwright.session import build_session
from tabwright.sources.files import join_path
from tabwright.sources.scratch import new_scratch_folder, scratch_scope

NEAR_DUPLICATE_THRESHOLD = 0.8


def filter_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all whose text is null or has no words."""
    return drop_low_quality(
        docs, jobs.train_quality_model(spark, source), jobs.QUALITY_THRESHOLD
    )


def filter_toxicity(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are not toxic."""
    return drop_toxic(
        docs, jobs.train_toxicity_model(spark, source), jobs.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deduplicate texts that are identical up to whitespace. Null and blank texts count as duplicates of each other."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Pack all tokens of all rows into training sequences. A null or empty text yields only the end-of-text token."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source documents and return the packed position of each remaining document piece.

    If ``output`` is given, it must be a new directory. Each stage's result is saved there under the stage name.
    """
    output_dir = output or new_scratch_folder(spark, "corpus").path
    docs = jobs.read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(
                join_path(output_dir, stage_name)
            )
        docs = spark.read.parquet(join_path(output_dir, stage_name))
    return docs


def main() -> None:
    """Parse the source and output directories from the command line and run the pipeline."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)


if __name__ == "__main__":
    main()
