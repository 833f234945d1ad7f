"""Command-line interface for the corpus jobs: ``python -m hearthmap.llm --help``."""

import argparse
import inspect
import tempfile
from collections.abc import Sequence

from hearthmap.llm import jobs
from hearthmap.session import build_session
from hearthmap.sources.scratch import scratch_scope, set_local_scratch_folder

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__ and job is not jobs.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="hearthmap.llm", description="Run a job on a corpus and store its report."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).replace("%", "%%")
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "output", help="the new folder for the report, as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = int if param.annotation is int else str
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
            )
    options = vars(parser.parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("output")
    set_local_scratch_folder(tempfile.gettempdir())
    spark = build_session()
    with scratch_scope(spark):
        job(spark, **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
