"""Streaming jobs for sales and their change feed. None uses a watermark, so late data is never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from hearthmap.functions.periods import sale_year
from hearthmap.operators.areas import area_postcodes, filter_area_sales
from hearthmap.operators.ranking import get_latest_rows
from hearthmap.operators.trends import monthly_baseline
from hearthmap.sources.database import Database
from hearthmap.sources.lines import filter_accepted, parse_lines, filter_rejected
from hearthmap.sources.loading import file_year, assign_sequential_ids
from hearthmap.sources.maintenance import CHANGE_ORDER, SALE_KEY, has_known_status
from hearthmap.sources.price_database import (
    STORED_SALES_SCHEMA,
    PriceDatabase,
    get_max_id,
    lay_out_sales,
)
from hearthmap.sources.schemas import SALES_FORMAT
from hearthmap.sources.scratch import scratch_scope
from hearthmap.streaming.runtime import LARGE_STATE_CONFIG, SMALL_STATE_CONFIG, start
from hearthmap.streaming.sinks import (
    COMPACTION_INTERVAL,
    MergeOnReadTable,
    append_batch,
)

APPENDED_SALES_NAME = "appended_sales"
INGESTED_SALES_TABLE = "ingested_sales"
DISTINCT_SALES_TABLE = "distinct_sales"
MONTHLY_BASELINE_TABLE = "monthly_baseline"
AREA_TRENDS_TABLE = "area_trends"
SALE_STATES_TABLE = "sale_state_upserts"


def ingest_lines(
    lines_df: DataFrame, database: PriceDatabase, interval: str | None = None
) -> StreamingQuery:
    """Append each streamed line of the yearly files exactly once, to ``ingested_sales`` or the quarantine table."""
    table = database.table(INGESTED_SALES_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_batch(
                database.rejected_sales,
                filter_rejected(batch_df),
                INGESTED_SALES_TABLE,
                batch_id,
            )
            append_batch(
                table,
                filter_accepted(batch_df).select(
                    "line_id", file_year(), *SALES_FORMAT.names
                ),
                INGESTED_SALES_TABLE,
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return start(
        _checked(lines_df, database),
        database,
        INGESTED_SALES_TABLE,
        write_batch,
        interval,
    )


def append_lines(
    lines_df: DataFrame, database: PriceDatabase, interval: str | None = None
) -> StreamingQuery:
    """Like ``ingest_lines``, but append to the main sales table, where batch jobs see each committed micro-batch.

    New sales use the table's existing partitioning and sort order, and their ids continue from the maximum stored id.
    """
    sales_table = database.sales
    sales_table.create_if_absent(STORED_SALES_SCHEMA)
    cached_version, cached_max_id = None, 0

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal cached_version, cached_max_id
        base_commit = sales_table.head()
        if base_commit.includes(APPENDED_SALES_NAME, batch_id):
            return
        # Scan for the maximum id only on the first batch, or after another writer has modified the table.
        max_id = (
            cached_max_id
            if base_commit.version == cached_version
            else get_max_id(sales_table, base_commit)
        )
        with scratch_scope(batch_df.sparkSession):
            numbered_df = assign_sequential_ids(batch_df, max_id)
            new_sales_df = filter_accepted(numbered_df).select(
                "*", file_year(), col("line_id").alias("streamed_line")
            )
            append_batch(
                database.rejected_sales,
                filter_rejected(numbered_df),
                APPENDED_SALES_NAME,
                batch_id,
            )
            cached_version = append_batch(
                sales_table,
                lay_out_sales(new_sales_df),
                APPENDED_SALES_NAME,
                batch_id,
                lay_out_sales,
                base_commit,
            )
            cached_max_id = max_id + new_sales_df.count()

    return start(
        _checked(lines_df, database),
        database,
        APPENDED_SALES_NAME,
        write_batch,
        interval,
    )


def deduplicate_sales(
    sales_df: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each sale to ``distinct_sales``. The state store holds one row per sale.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a sale to one task. An aggregation is used instead so
    that duplicates are combined map-side. A sale is new if its earliest and latest batch timestamps are equal.
    """
    table = database.table(DISTINCT_SALES_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.head().includes(DISTINCT_SALES_TABLE, batch_id):
            # A replayed batch must still be fully evaluated, or its state would not be committed.
            batch_df.write.format("noop").mode("append").save()
        append_batch(table, batch_df, DISTINCT_SALES_TABLE, batch_id)

    grouped_sales = sales_df.withColumn("batch_time", current_timestamp()).groupBy(
        SALES_FORMAT.names
    )
    first_seen_df = (
        grouped_sales.agg(expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start(
        first_seen_df,
        database,
        DISTINCT_SALES_TABLE,
        write_batch,
        interval,
        "update",
        LARGE_STATE_CONFIG,
    )


def maintain_baseline(
    sales_df: DataFrame, database: Database, interval: str | None = None
) -> StreamingQuery:
    """Keep ``monthly_baseline`` up to date. It has only one row per month and type, so each batch overwrites it."""
    table = database.table(MONTHLY_BASELINE_TABLE)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)
        table.retire()

    return start(
        monthly_baseline(sales_df),
        database,
        MONTHLY_BASELINE_TABLE,
        write_batch,
        interval,
        "complete",
        SMALL_STATE_CONFIG,
    )


def area_trends(database: Database) -> MergeOnReadTable:
    """Return the table of sale count and min, max, total and mean price per ``area_id`` and ``sale_year``."""
    return MergeOnReadTable(
        database.table(AREA_TRENDS_TABLE),
        _merge_area_totals,
        compact_every=COMPACTION_INTERVAL,
    )


def maintain_area_trends(
    sales_df: DataFrame,
    gazetteer_df: DataFrame,
    areas_df: DataFrame,
    database: Database,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``area_trends`` up to date with the sales that match each area's bounding box and filters."""
    area_postcodes_df = area_postcodes(areas_df, gazetteer_df, with_filters=True)
    trends_table = area_trends(database)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_sales_df = batch_df.select(
            "db_id", "postcode", "date_of_transfer", "property_type", "price"
        )
        area_sales_df = filter_area_sales(new_sales_df, area_postcodes_df)
        price_columns = [
            col("price").alias(name)
            for name in ("min_price", "max_price", "total_price")
        ]
        partial_totals_df = area_sales_df.select(
            "area_id", sale_year(), lit(1).alias("sale_count"), *price_columns
        )
        trends_table.upsert(partial_totals_df, AREA_TRENDS_TABLE, batch_id)

    return start(sales_df, database, AREA_TRENDS_TABLE, write_batch, interval)


def get_sale_states_table(database: Database) -> MergeOnReadTable:
    """Return the table of each sale's latest change. Deletes leave tombstones so older changes cannot undo them."""
    return MergeOnReadTable(
        database.table(SALE_STATES_TABLE),
        lambda df: get_latest_rows(df, [SALE_KEY], CHANGE_ORDER),
    )


def track_changes(
    changes_df: DataFrame, database: PriceDatabase, interval: str | None = None
) -> StreamingQuery:
    """Upsert a change feed into the sale states table, tolerating out-of-order and duplicate delivery."""
    table = get_sale_states_table(database)
    is_deleted = col("record_status") == "D"
    detail_columns = [
        when(~is_deleted, col(name)).alias(name)
        for name in ("price", "date_of_transfer", "postcode")
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            database.rejected_changes,
            batch_df.filter(~has_known_status()).distinct(),
            SALE_STATES_TABLE,
            batch_id,
        )
        valid_df = batch_df.filter(has_known_status())
        states_df = valid_df.select(
            SALE_KEY,
            "change_id",
            "published_at",
            is_deleted.alias("deleted"),
            *detail_columns
        )
        table.upsert(states_df, SALE_STATES_TABLE, batch_id)

    return start(changes_df, database, SALE_STATES_TABLE, write_batch, interval)


def _checked(lines_df: DataFrame, database: PriceDatabase) -> DataFrame:
    return parse_lines(
        lines_df.filter(col("file_name").isin(database.yearly_files())), SALES_FORMAT
    )


def _merge_area_totals(totals: DataFrame) -> DataFrame:
    aggregations = {
        "sale_count": F.sum,
        "min_price": F.min,
        "max_price": F.max,
        "total_price": F.sum,
    }
    merged_df = totals.groupBy("area_id", "sale_year").agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )
    return merged_df.withColumn("mean_price", expr("total_price / sale_count"))
