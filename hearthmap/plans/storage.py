"""Jobs that validate, write and maintain the sales and gazetteer tables. They modify a copy in ``target``, never the input."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, max_by, struct

from hearthmap.operators.joins import repartition_if_small
from hearthmap.operators.ranking import with_row_number
from hearthmap.operators.transactions import (
    filter_by_date_range,
    filter_by_property_type,
)
from hearthmap.sources import maintenance
from hearthmap.sources.database import Table
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.lines import parse_lines, filter_rejected
from hearthmap.sources.loading import GAZETTEER_BACKUP_TABLE
from hearthmap.sources.price_database import PriceDatabase
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT, FileFormat
from hearthmap.sources.scratch import materialise


def validate_sale_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the validation result for each raw sale line, and quarantine the invalid lines."""
    return _validate_and_quarantine(
        Dataset(spark, data_dir).sale_lines,
        SALES_FORMAT,
        PriceDatabase(spark, target).rejected_sales,
    )


def validate_postcode_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the validation result for each raw gazetteer line, and quarantine the invalid lines."""
    quarantine = PriceDatabase(spark, target).rejected_postcodes
    return _validate_and_quarantine(
        Dataset(spark, data_dir).gazetteer_lines, GAZETTEER_FORMAT, quarantine
    )


def validate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each field of both file formats, count the well-formed raw lines and those that violate the field's rule."""

    def count_violations(table: str, file_format: FileFormat) -> DataFrame:
        lines = repartition_if_small(Dataset(spark, data_dir).read(table))
        pattern_counts = parse_lines(lines, file_format).groupBy("bad_fields").count()
        by_field = pattern_counts.withColumn(
            "field", explode(lit(file_format.names))
        ).dropna(subset="bad_fields")
        return by_field.groupBy(lit(table).alias("table_name"), "field").agg(
            F.sum("count").alias("checked_rows"),
            expr("sum(if(array_contains(bad_fields, field), count, 0)) AS bad_rows"),
        )

    return count_violations("pp_lines", SALES_FORMAT).union(
        count_violations("postcode_lines", GAZETTEER_FORMAT)
    )


def typed_table_sink(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the sales and gazetteer as typed tables, overwriting any existing ones, and return the stored sales."""
    data = Dataset(spark, data_dir)
    database = PriceDatabase(spark, target)
    database.import_gazetteer(data.gazetteer)
    return database.import_sales(data.sales).select("db_id", *SALES_FORMAT.names)


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row IDs to all sales, starting at 1 and ordered by date, then load order."""
    sales = Dataset(spark, data_dir).sales.select("db_id", "date_of_transfer")
    return with_row_number(sales, ["date_of_transfer", "db_id"], "row_id")


def write_query_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the sales in a layout for lookups, then query the last-loaded postcode, winter 2007-08 and detached houses."""
    stored_sales = PriceDatabase(spark, target).import_sales(
        Dataset(spark, data_dir).sales
    )
    latest_postcode = stored_sales.agg(max_by("postcode", "db_id")).first()[0]
    lookups = {
        "postcode": stored_sales.filter(col("postcode") == lit(latest_postcode)),
        "date": filter_by_date_range(stored_sales, "2007-12-01", "2008-02-29"),
        "type": filter_by_property_type(stored_sales, "D"),
    }
    columns = ["db_id", "postcode", "date_of_transfer", "property_type", "price"]
    results = [
        df.select(lit(name).alias("lookup"), *columns) for name, df in lookups.items()
    ]
    return reduce(DataFrame.union, results)


def clean_postcodes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete postcodes that are outside England and Wales or have no longitude, and return the remaining rows."""
    database = PriceDatabase(spark, target)
    database.import_gazetteer(Dataset(spark, data_dir).gazetteer)
    return maintenance.clean_gazetteer(database)


def clean_with_backup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Back up and clean the gazetteer, then flag the backup rows that are still in the live table."""
    database = PriceDatabase(spark, target)
    database.import_gazetteer(Dataset(spark, data_dir).gazetteer)
    live = maintenance.clean_gazetteer(database, GAZETTEER_BACKUP_TABLE).select(
        "db_id", struct("*").alias("live")
    )
    backup = (
        database.table(GAZETTEER_BACKUP_TABLE).read().withColumn("backup", struct("*"))
    )
    joined = backup.join(live, "db_id", "left")
    return joined.selectExpr(
        "db_id", "postcode", "country", "longitude", "backup <=> live AS in_live"
    )


def merge_sale_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the sales table, and return its rows labelled as kept, updated or inserted."""
    data = Dataset(spark, data_dir)
    database = PriceDatabase(spark, target)
    database.import_sales(data.sales)
    return maintenance.merge_changes(database, data.sale_changes).select(
        "db_id", "origin", *SALES_FORMAT.names
    )


def merge_gazetteer_release(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the next release into the gazetteer, and report which postcodes are new, changed, moved or not listed."""
    data = Dataset(spark, data_dir)
    database = PriceDatabase(spark, target)
    database.import_gazetteer(data.gazetteer)
    outcomes = maintenance.upsert_gazetteer_release(database, data.gazetteer_lines)
    merged = database.gazetteer.read().join(outcomes, "postcode")
    coordinate_columns = ["easting", "northing", "lattitude", "longitude"]
    return merged.select(
        "postcode", "outcome", "status", "old_status", "country", *coordinate_columns
    )


def _validate_and_quarantine(
    lines: DataFrame, file_format: FileFormat, quarantine: Table
) -> DataFrame:
    validation_results = parse_lines(
        repartition_if_small(lines), file_format
    ).selectExpr(
        *lines.drop("line_text").columns,
        "if(problem IS NULL, NULL, line_text) AS line_text",
        "problem",
        "array_size(bad_fields) AS bad_fields",
    )
    validation_results = materialise(validation_results, "verdicts")
    quarantine.append_unseen(filter_rejected(validation_results))
    return validation_results.drop("line_text")
