"""Load the published CSV files into a price database. Every line is either loaded or quarantined with a reason."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, regexp_extract, when

from hearthmap.operators.ranking import with_row_number_no_shuffle
from hearthmap.operators.transactions import is_usable_postcode, transactions
from hearthmap.sources.database import Staged, Table
from hearthmap.sources.files import HadoopFileSystem
from hearthmap.sources.lines import (
    filter_accepted,
    parse_lines,
    read_lines,
    filter_rejected,
)
from hearthmap.sources.price_database import (
    REJECTED_LINES_SCHEMA,
    STORED_SALES_SCHEMA,
    PriceDatabase,
    get_max_id,
    lay_out_gazetteer,
    lay_out_sales,
)
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT, FileFormat

GAZETTEER_FILE = "postcodes.csv"
GAZETTEER_BACKUP_TABLE = "postcode_data_backup"


def file_year() -> Column:
    """Extract the year from ``file_name``, or null if the name does not match. It may differ from the sale year."""
    return (
        regexp_extract("file_name", r"\App-([0-9]{4})\.csv\z", 1)
        .try_cast("int")
        .alias("file_year")
    )


def assign_sequential_ids(parsed: DataFrame, id_offset: int = 0) -> DataFrame:
    """Materialise the ``parse_lines`` output and assign accepted lines consecutive ``db_id``s from ``id_offset + 1``.

    No shuffle is needed: IDs are ordered by file name, then by partition, and only then by ``line_id``.
    """
    file_columns = [name for name in parsed.columns if name == "file_name"]
    flagged = parsed.drop("bad_fields").withColumns(
        {
            "_accepted": isnull("problem"),
            "line_text": when(isnotnull("problem"), col("line_text")),
        }
    )
    numbered = with_row_number_no_shuffle(
        flagged, ["line_id"], "db_id", ["_accepted"], first_by=file_columns
    )
    return numbered.withColumn(
        "db_id", when(col("_accepted"), col("db_id") + id_offset)
    ).drop("_accepted")


def load_sales(
    database: PriceDatabase, folder: str, years: Iterable[int] | None = None
) -> DataFrame:
    """Overwrite the sales table with the yearly files in ``folder``, and return it. Missing files are skipped."""
    file_names = _list_available_files(database, folder, years)
    parsed = assign_sequential_ids(
        parse_lines(read_lines(database.spark, folder, file_names), SALES_FORMAT)
    )
    progress = dict.fromkeys(file_names, 0)
    database.rejected_sales.replace(filter_rejected(parsed), progress=progress)
    return database.sales.replace(
        _apply_sales_layout(filter_accepted(parsed)), progress=progress
    )


def load_gazetteer(
    database: PriceDatabase, folder: str, file_name: str = GAZETTEER_FILE
) -> DataFrame:
    """Overwrite the gazetteer with the uncleaned postcodes from a file, and return it."""
    parsed = assign_sequential_ids(
        parse_lines(read_lines(database.spark, folder, [file_name]), GAZETTEER_FORMAT)
    )
    database.rejected_postcodes.replace(filter_rejected(parsed))
    return database.import_gazetteer(filter_accepted(parsed))


def append_sales(
    database: PriceDatabase, lines: DataFrame, quoted: bool = True
) -> DataFrame:
    """Append lines to the sales table in one commit, and return the inserted rows with their ``line_id``.

    IDs continue from the current maximum, in line order. Not idempotent: appending the same lines creates duplicates.
    """
    return _append_lines(
        lines,
        replace(SALES_FORMAT, quoted=quoted),
        database.sales,
        database.rejected_sales,
        _apply_sales_layout,
    )


def append_typed_sales(database: PriceDatabase, sales: DataFrame) -> None:
    """Append already typed sales rows to the sales table in one commit, assigning new IDs."""
    base_version = database.sales.head()
    numbered = with_row_number_no_shuffle(
        sales.select(SALES_FORMAT.names), ["date_of_transfer"], "db_id"
    )
    max_id = get_max_id(database.sales, base_version)
    database.sales.append(
        lay_out_sales(numbered.withColumn("db_id", col("db_id") + max_id)), base_version
    )


def append_postcodes(
    database: PriceDatabase, lines: DataFrame, quoted: bool = False
) -> DataFrame:
    """Append lines to the gazetteer, with the same semantics as ``append_sales``."""
    file_format = replace(GAZETTEER_FORMAT, quoted=quoted)
    return _append_lines(
        lines,
        file_format,
        database.gazetteer,
        database.rejected_postcodes,
        lay_out_gazetteer,
    )


@dataclass(frozen=True)
class StagedFile:
    """A yearly file whose rows are written but not yet committed."""

    database: PriceDatabase
    name: str
    sales: Staged
    rejects: Staged

    def commit(self) -> None:
        # Commit sales last, as that marks the file as loaded. Retrying after a partial commit won't duplicate rejects.
        self.database.rejected_sales.append_once(self.rejects, self.name)
        self.database.sales.append_once(self.sales, self.name)


def stage_missing_files(
    database: PriceDatabase,
    folder: str,
    years: Iterable[int] | None = None,
    files_per_job: int = 16,
) -> Iterator[StagedFile]:
    """Stage the uncommitted yearly files in batches, yielding a ``StagedFile`` for each."""
    file_names = _list_available_files(database, folder, years)
    database.sales.create_if_absent(STORED_SALES_SCHEMA)
    database.rejected_sales.create_if_absent(REJECTED_LINES_SCHEMA)
    current_version = database.sales.head()
    file_names = [name for name in file_names if not current_version.includes(name)]
    for start in range(0, len(file_names), files_per_job):
        batch = file_names[start : start + files_per_job]
        max_id = get_max_id(database.sales, database.sales.head())
        parsed = assign_sequential_ids(
            parse_lines(read_lines(database.spark, folder, batch), SALES_FORMAT), max_id
        )
        staged_sales = database.sales.stage(
            _apply_sales_layout(filter_accepted(parsed), "file_name"), "file_name"
        )
        staged_rejects = database.rejected_sales.stage(
            filter_rejected(parsed).withColumn("source", col("file_name")), "source"
        )
        for name in batch:
            yield StagedFile(
                database, name, staged_sales.only(name), staged_rejects.only(name)
            )


def resume_load(
    database: PriceDatabase, folder: str, years: Iterable[int] | None = None
) -> list[str]:
    """Load the yearly files that are not yet committed, with one commit per file, and return their names.

    Safe to rerun after an interruption: each file is loaded exactly once.
    """
    loaded_files = []
    for staged_file in stage_missing_files(database, folder, years):
        staged_file.commit()
        loaded_files.append(staged_file.name)
    return loaded_files


def build_load_report(database: PriceDatabase) -> DataFrame:
    """Aggregate ``loaded_rows``, ``rejected_rows`` and ``total_price`` per ``file_year`` from the stored tables."""
    years = database.years
    all_years = database.spark.range(years.start, years.stop, numPartitions=1)
    metric_dfs = [
        all_years.selectExpr(
            "int(id) AS file_year",
            "0L AS loaded_rows",
            "0L AS rejected_rows",
            "0L AS total_price",
        ),
        database.sales.read().selectExpr("file_year", "1L", "0L", "price"),
        database.rejected_sales.read()
        .select(file_year())
        .selectExpr("file_year", "0L", "1L", "0L"),
    ]
    metrics = reduce(DataFrame.union, metric_dfs).filter(
        col("file_year").between(years[0], years[-1])
    )
    return metrics.groupBy("file_year").agg(
        *[F.sum(name).alias(name) for name in metrics.columns[1:]]
    )


def build_database(
    database: PriceDatabase,
    folder: str,
    years: Iterable[int] | None = None,
    gazetteer_file: str = GAZETTEER_FILE,
) -> DataFrame:
    """Rebuild a database from the files in ``folder``: load both tables, clean the gazetteer, and store their join.

    Returns the ``row_count`` and ``total_price`` of each ``stage``, computed from the stored tables.
    """
    sales = load_sales(database, folder, years)
    raw_postcodes = database.table(GAZETTEER_BACKUP_TABLE).replace(
        load_gazetteer(database, folder, gazetteer_file)
    )
    clean_postcodes = database.gazetteer.replace(
        raw_postcodes.filter(is_usable_postcode())
    )
    stages = {
        "sales_loaded": sales,
        "sales_rejected": database.rejected_sales.read(),
        "postcodes_loaded": raw_postcodes,
        "postcodes_rejected": database.rejected_postcodes.read(),
        "postcodes_clean": clean_postcodes,
        "sales_located": database.located_sales.replace(
            transactions(sales, clean_postcodes)
        ),
    }

    def summarise_stage(stage: str, df: DataFrame) -> DataFrame:
        total_price_expr = (
            "coalesce(sum(price), 0)" if "price" in df.columns else "bigint(NULL)"
        )
        return df.selectExpr(
            f"'{stage}' AS stage",
            "count(*) AS row_count",
            f"{total_price_expr} AS total_price",
        )

    return reduce(
        DataFrame.union, [summarise_stage(stage, df) for stage, df in stages.items()]
    )


def _append_lines(
    lines: DataFrame,
    file_format: FileFormat,
    table: Table,
    quarantine_table: Table,
    apply_layout: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    base_version = table.head()
    max_id = get_max_id(table, base_version)
    parsed = assign_sequential_ids(
        parse_lines(lines.repartitionByRange("line_id"), file_format), max_id
    )
    quarantine_table.append(filter_rejected(parsed))
    table.append(apply_layout(filter_accepted(parsed)), base_version)
    return (
        table.read()
        .filter(col("db_id") > max_id)
        .join(parsed.select("db_id", "line_id"), "db_id")
    )


def _apply_sales_layout(sales: DataFrame, *kept_apart: str) -> DataFrame:
    return lay_out_sales(sales.select("*", file_year()), *kept_apart)


def _list_available_files(
    database: PriceDatabase, folder: str, years: Iterable[int] | None
) -> list[str]:
    file_names = database.yearly_files(years)
    fs = HadoopFileSystem(database.spark, folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"there is no folder {folder}")
    return sorted(set(file_names).intersection(fs.names_in(folder)))
