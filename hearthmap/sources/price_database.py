"""Table definitions and storage layout for the property price database."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hearthmap.domain import PUBLISHED_YEARS
from hearthmap.functions.periods import sale_year
from hearthmap.operators.transactions import type_code
from hearthmap.sources.database import Commit, Database, Table
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT

# Lineage columns: ``file_year`` is the year of the source file, if any; ``streamed_line`` is a streamed sale's line id.
STORED_SALES_SCHEMA = f"db_id bigint, file_year int, streamed_line bigint, {SALES_FORMAT.ddl}, sale_year int, type_code string"
REJECTED_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_text string, problem string"
)

SALE_PARTITION_COLUMNS = ("sale_year", "type_code")
_POSTCODE_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#postcode": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# Use zstd because much of each row is a random hexadecimal identifier, which Snappy cannot compress.
_COMPRESSION_OPTIONS = {"compression": "zstd"}


class PriceDatabase(Database):
    """Database of sales, the postcode gazetteer, their join, and a quarantine table for each input type.

    ``years`` is the range of years with a published yearly sales file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        years: range = PUBLISHED_YEARS,
    ):
        super().__init__(spark, folder)
        self.years = years
        self.sales = self.table(
            "pp_data",
            SALE_PARTITION_COLUMNS,
            _POSTCODE_BLOOM_FILTER_OPTIONS | _COMPRESSION_OPTIONS,
        )
        self.gazetteer = self.table("postcode_data")
        self.located_sales = self.table("located_sales")
        self.monthly_baseline = self.table("monthly_baseline")
        self.rejected_sales = self.table("rejected_sale_lines")
        self.rejected_postcodes = self.table("rejected_postcode_lines")
        self.rejected_changes = self.table("rejected_changes")

    def yearly_files(self, years: Iterable[int] | None = None) -> list[str]:
        """Return the sales file names for ``years`` (default: all). Raises ``ValueError`` for an unpublished year."""
        years = sorted(set(self.years if years is None else years))
        unpublished_years = [year for year in years if year not in self.years]
        if unpublished_years:
            raise ValueError(
                f"sales are published for {self.years[0]} to {self.years[-1]}, not for {unpublished_years}"
            )
        return [f"pp-{year}.csv" for year in years]

    def import_sales(self, sales: DataFrame) -> DataFrame:
        """Overwrite the sales table with typed rows that already have a ``db_id``, and return the stored table."""
        return self.sales.replace(lay_out_sales(sales))

    def import_gazetteer(self, gazetteer: DataFrame) -> DataFrame:
        """Overwrite the gazetteer with typed rows that already have a ``db_id``, and return the stored table."""
        return self.gazetteer.replace(lay_out_gazetteer(gazetteer))


def lay_out_sales(sales: DataFrame, *kept_apart: str) -> DataFrame:
    """Range-partition and sort sales so that lookups by date, type or postcode skip most of the stored table.

    The table is partitioned by year and type, and sorted by postcode within each partition. Parquet statistics,
    dictionaries and Bloom filters can then prune row groups and pages by postcode. Unlike bucketing, range partitioning
    with the row id as the last key can spread a skewed postcode across many files.
    """
    lineage_columns = {"file_year": "int", "streamed_line": "bigint"}
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in lineage_columns.items()
        if name not in sales.columns
    }
    type_code_col = type_code(col("property_type")).alias("type_code")
    output_df = sales.withColumns(missing_columns).select(
        *kept_apart,
        "db_id",
        *lineage_columns,
        *SALES_FORMAT.names,
        sale_year(),
        type_code_col,
    )
    sort_columns = [*kept_apart, *SALE_PARTITION_COLUMNS, "postcode", "db_id"]
    return output_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        sort_columns
    )


def lay_out_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Range-partition and sort the gazetteer so that a postcode lookup reads a single row group."""
    sort_columns = ["postcode", "db_id"]
    return (
        gazetteer.select("db_id", *GAZETTEER_FORMAT.names)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
    )


def get_max_id(table: Table, commit: Commit) -> int:
    """Return the maximum ``db_id`` in the table as of ``commit``, or 0 if it is empty."""
    return (
        (table.read(commit).agg(F.max("db_id")).first()[0] or 0)
        if commit.folders
        else 0
    )
