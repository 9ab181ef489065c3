"""Command-line interface: ``python -m shelfline.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from shelfline.llm import jobs
from shelfline.session import build_session

JOBS = (
    jobs.quality_scores,
    jobs.secret_scan,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.benchmark_contamination,
    jobs.token_counts,
    jobs.chat_digests,
    jobs.best_fit_packing,
    jobs.token_file_round_trip,
    jobs.shard_placement,
    jobs.language_predictions,
    jobs.phrase_collocations,
    jobs.whitened_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="shelfline.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument(
            "result", help="new folder for the job's rows, as Parquet"
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output", help="new folder for the files that the job writes"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    job(build_session("shelfline-llm"), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
