"""Command-line interface: ``python -m hearthmap --help``."""

import argparse
import datetime
import inspect
import json
import tempfile
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmap.domain import PUBLISHED_YEARS
from hearthmap.plans import stored
from hearthmap.plans.catalogue import JOBS
from hearthmap.session import build_session
from hearthmap.sources import loading, releases
from hearthmap.sources.dataset import SCHEMAS, Dataset
from hearthmap.sources.price_database import PriceDatabase
from hearthmap.sources.scratch import scratch_scope, set_local_scratch_folder


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            params_suffix = (
                f" [{', '.join(_get_job_parameters(name))}]"
                if _get_job_parameters(name)
                else ""
            )
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}{params_suffix}")
        return
    if options.command == "run":
        options.parameters = {
            name: _parse_value(value) for name, value in options.parameters
        }
        options.parameters |= {"target": options.target} if options.target else {}
        if unknown_params := sorted(
            options.parameters.keys() - _get_job_parameters(options.job)
        ):
            parser.error(
                f"{options.job} takes no {' or '.join(unknown_params)}; 'jobs' lists what each job takes"
            )
    if (
        options.command == "report"
        and not options.box
        and (options.dates or options.type)
    ):
        parser.error("--dates and --type go with --box")
    set_local_scratch_folder(tempfile.gettempdir())
    spark = build_session(options.master, dict(options.settings))
    with scratch_scope(spark):
        result_df = options.action(spark, options)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(options.rows, truncate=False)


def _get_job_parameters(job_name: str) -> list[str]:
    return list(inspect.signature(JOBS[job_name]).parameters)[2:]


def _parse_value(value: str) -> object:
    try:
        return json.loads(value)
    except ValueError:
        return value


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return JOBS[options.job](spark, ",".join(options.tables), **options.parameters)


def _value(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    data = Dataset(spark, options.tables)
    if options.property:
        latitude, longitude, date_str, property_type = options.property
        request_row = (
            1,
            float(latitude),
            float(longitude),
            datetime.date.fromisoformat(date_str),
            property_type,
            None,
        )
        requests_df = spark.createDataFrame(
            [request_row], SCHEMAS["valuation_requests"]
        )
    else:
        requests_df = data.requests
    return stored.value_requests(
        PriceDatabase(spark, options.database), requests_df, data.pois, data.tag_rules
    )


def _run_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    data = Dataset(spark, options.tables)
    if options.box:
        area_row = 1, *options.box, *(options.dates or (None, None)), options.type, None
        areas_df = spark.createDataFrame([area_row], SCHEMAS["study_areas"])
    else:
        areas_df = data.study_areas
    return stored.report_areas(
        PriceDatabase(spark, options.database),
        areas_df,
        data.pois,
        options.period,
        options.k,
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return releases.refresh(
        PriceDatabase(spark, options.database),
        Dataset(spark, options.tables).sale_changes,
    )


def _run_build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    database = PriceDatabase(spark, options.database)
    return loading.build_database(
        database, options.source, options.years, options.gazetteer_file
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    database = PriceDatabase(spark, options.database)
    loading.resume_load(database, options.source, options.years)
    return loading.build_load_report(database).orderBy("file_year")


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    PriceDatabase(spark, options.database).register_views()
    return spark.sql(options.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthmap", description="Load, explore and value property sales on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    def add_command(name: str, action, description: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--master",
            help="the Spark master; by default that of spark-submit, or local",
        )
        set_opts = {
            "dest": "settings",
            "nargs": 2,
            "action": "append",
            "default": [],
            "metavar": ("NAME", "VALUE"),
        }
        subparser.add_argument(
            "--set", help="a Spark setting; may be repeated", **set_opts
        )
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder instead of showing it",
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many rows to show"
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run_job, "run a ready-made job")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "tables",
        nargs="+",
        help="databases or folders of input tables; the first that has a table wins",
    )
    param_opts = {
        "dest": "parameters",
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    run.add_argument(
        "--param",
        help="a parameter of the job, in JSON or plain text; may be repeated",
        **param_opts,
    )
    run.add_argument(
        "--target",
        help="the database folder in which the job keeps the tables that it stores",
    )

    build = add_command(
        "build", _run_build, "rebuild a database from a folder of CSV files"
    )
    build.add_argument("--gazetteer-file", default=loading.GAZETTEER_FILE)
    load = add_command(
        "load", _load, "add the yearly sales files that a database does not have yet"
    )
    for command in (build, load):
        command.add_argument("source", help="the folder of pp-<year>.csv files")
        command.add_argument("database", help="the database folder")
        command.add_argument(
            "--years", type=int, nargs="+", choices=PUBLISHED_YEARS, metavar="YEAR"
        )
        command.set_defaults(years=PUBLISHED_YEARS)

    value = add_command(
        "value", _value, "value properties from the sales in a database"
    )
    property_opts = {"nargs": 4, "metavar": ("LATITUDE", "LONGITUDE", "DATE", "TYPE")}
    value.add_argument(
        "--property",
        help="one property, instead of the table valuation_requests",
        **property_opts,
    )
    report = add_command(
        "report", _run_report, "report on study areas from the sales in a database"
    )
    box_opts = {
        "nargs": 4,
        "type": float,
        "metavar": ("MIN_LAT", "MAX_LAT", "MIN_LON", "MAX_LON"),
    }
    report.add_argument(
        "--box", help="one area, instead of the table study_areas", **box_opts
    )
    report.add_argument(
        "--dates", nargs=2, type=datetime.date.fromisoformat, metavar=("FIRST", "LAST")
    )
    report.add_argument("--type", help="the one property type to count in the box")
    report.add_argument(
        "--period", default="Y", help="the period of the trend, such as Y, Q or M"
    )
    report.add_argument(
        "-k", type=int, default=50, help="how many nearest amenities to measure"
    )
    refresh = add_command(
        "refresh",
        _run_refresh,
        "bring a database up to date from the change feed pp_changes",
    )
    for command in (value, report, refresh):
        command.add_argument("database", help="the database folder")
        command.add_argument("tables", help="the folder of the other input tables")

    sql = add_command("sql", _sql, "query the tables of a database in Spark SQL")
    sql.add_argument("database", help="the database folder")
    sql.add_argument("statement")
    return parser
