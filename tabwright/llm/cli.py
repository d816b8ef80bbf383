"""Command-line interface for the corpus jobs: ``python -m tabwright.llm JOB --source FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tabwright.llm import jobs
from tabwright.options import add_options, get_job_kwargs
from tabwright.session import build_session
from tabwright.sources.output import JobOutput

JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.embedding_duplicates,
    jobs.piece_round_trip,
    jobs.packed_token_files,
    jobs.packed_sequences,
    jobs.balanced_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to the output directory under the job's name."""
    parser = argparse.ArgumentParser(
        prog="tabwright.llm", description="Turn a text corpus into training data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--source",
            required=True,
            help="folder of the documents, labels and embeddings",
        )
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        add_options(subparser, job)
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    spark = build_session(arguments.master)
    job = arguments.job
    result_df = job(spark, arguments.source, **get_job_kwargs(job, arguments))
    JobOutput(spark, arguments.output).write(job.__name__, result_df)
