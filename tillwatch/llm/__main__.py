"""Command-line interface for the corpus jobs. See ``python -m tillwatch.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillwatch.llm import jobs
from tillwatch.session import build_session

_JOBS = (
    jobs.document_languages,
    jobs.simhash_components,
    jobs.embedding_components,
    jobs.benchmark_contamination,
    jobs.context_tree_scores,
    jobs.url_verdicts,
    jobs.token_counts,
    jobs.sentence_pieces,
    jobs.balanced_shards,
)
_OPTIONS = {
    "map_folder": "keeps the versions of the slot map, so that the next run moves few records",
    "save_to": "a new folder in which to keep what is learned",
    "model": "a folder that --save-to has filled; it is applied, and nothing is learned",
    "tokenizer_dir": "holds the tokenizer files (default: the environment's TOKENIZER_DIR)",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch.llm",
        description="Prepare a corpus for training language models.",
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="holds the tables, each as <table>.parquet"
        )
        job_parser.add_argument("out", help="a new folder for the result, as Parquet")
        for name in sorted(_OPTIONS.keys() & inspect.signature(job).parameters):
            job_parser.add_argument(f"--{name.replace('_', '-')}", help=_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if options.get("model") and options.get("save_to"):
        parser.error("with --model nothing is learned, so there is nothing to save")
    job, master, output_dir = map(options.pop, ("job", "master", "out"))
    job(
        SparkSession.getActiveSession() or build_session(master), **options
    ).write.parquet(output_dir)


if __name__ == "__main__":
    main()
