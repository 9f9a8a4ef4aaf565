"""Apply one operator to a corpus folder: `python -m coverhouse.llm <job> <corpus> <output>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coverhouse.llm import jobs
from coverhouse.session import build_session

_JOBS = (
    jobs.archive_pages,
    jobs.encode_pieces,
    jobs.encode_byte_pairs,
    jobs.document_fingerprints,
    jobs.near_duplicate_documents,
    jobs.export_token_files,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.secret_findings,
    jobs.near_duplicate_embeddings,
    jobs.ranked_documents,
    jobs.repaired_conversations,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m coverhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.partition("\n")[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "corpus", help="the folder that holds the Parquet tables"
        )
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        if job in (jobs.encode_pieces, jobs.encode_byte_pairs, jobs.export_token_files):
            subparser.add_argument(
                "--tokenizers", help="the vocabularies; by default TOKENIZER_DIR"
            )
        if job in (jobs.archive_pages, jobs.export_token_files):
            subparser.add_argument(
                "--target", required=True, help="a new folder for the files"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job, corpus, output = (options.pop(name) for name in ("job", "corpus", "output"))
    spark = SparkSession.getActiveSession() or build_session()
    job(spark, corpus, **options).write.parquet(output)


if __name__ == "__main__":
    main()
