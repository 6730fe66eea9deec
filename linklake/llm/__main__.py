"""Run one training-data job over a corpus and write its result as Parquet."""

import json
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linklake.common.scratch import materialize_counted
from linklake.llm import jobs
from linklake.session import get_session

_JOBS = (
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.license_report,
    jobs.near_duplicates,
    jobs.weighted_fingerprints,
    jobs.nearest_neighbours,
    jobs.pseudonymised_texts,
    jobs.source_mix,
    jobs.token_digests,
    jobs.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its output path and row count as a line of JSON."""
    parser = ArgumentParser(prog="python -m linklake.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless the deployment sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument("--data", required=True, help="the corpus folder")
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        if job is jobs.warc_round_trip:
            job_parser.add_argument(
                "--root", required=True, help="a new folder for the archive"
            )
        job_parser.set_defaults(job=job)

    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session(args.master)
    result = args.job(
        spark, args.data, **({"root": args.root} if "root" in args else {})
    )
    _, metrics = materialize_counted(result, args.output)
    print(json.dumps({"output": args.output, "rows": metrics["n_rows"]}))


if __name__ == "__main__":
    main()
