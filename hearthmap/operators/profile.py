"""Table profiles and data-quality reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    replace,
    stddev_pop,
    struct,
    trim,
    upper,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from hearthmap.domain import COVERED_COUNTRIES
from hearthmap.functions.periods import period_start, sale_year
from hearthmap.operators.joins import join_summary
from hearthmap.operators.transactions import is_usable_postcode, price_totals
from hearthmap.sources.schemas import SALES_FORMAT

# Columns or SQL expressions: either a list whose entries double as report names, or a mapping keyed by report name.
ColumnSpecs = Sequence[str] | Mapping[str, str | Column]

_STATISTICS = {"min": F.min, "max": F.max, "avg": avg, "stddev": stddev_pop}


def numeric_summary(df: DataFrame, column_specs: ColumnSpecs) -> DataFrame:
    """Return one row per ``subject`` with its ``min``, ``max``, ``avg`` and population ``stddev``, ignoring nulls."""
    summaries = [
        struct(
            lit(name).alias("subject"),
            *[
                agg_func(value.cast("double")).alias(label)
                for label, agg_func in _STATISTICS.items()
            ],
        )
        for name, value in _to_named_columns(column_specs).items()
    ]
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def group_count(df: DataFrame, *group_columns: str | Column) -> DataFrame:
    """Return the ``row_count`` for each combination of the given columns or SQL expressions."""
    return df.groupBy(*map(_to_column, group_columns)).agg(
        count("*").alias("row_count")
    )


def summarise_table(
    df: DataFrame, numeric: ColumnSpecs = (), groupings: ColumnSpecs = ()
) -> DataFrame:
    """Profile a table in long format, with columns ``section``, ``subject``, ``label`` and ``amount``.

    Section ``total`` has the row count, ``numeric`` has the ``numeric_summary`` statistics and ``group`` has the row
    count per value of each grouping. Everything is computed in one scan and one aggregation over grouping sets.
    """
    numeric, groupings = _to_named_columns(numeric), _to_named_columns(groupings)
    values = [
        value.cast("double").alias(f"value{i}")
        for i, value in enumerate(numeric.values())
    ]
    labels = [
        value.cast("string").alias(f"label{i}")
        for i, value in enumerate(groupings.values())
    ]
    keys = [f"label{i}" for i in range(len(labels))]
    # Grouping sets return no rows for an empty table, so add a zero-weight placeholder row.
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr("0 AS weight")
    weighted_df = df.select(lit(1).alias("weight"), *values, *labels).unionByName(
        placeholder_df, allowMissingColumns=True
    )

    def build_entry(
        section: str, subject: str, label: Column, amount: Column
    ) -> Column:
        fields = {
            "section": lit(section),
            "subject": lit(subject),
            "label": label,
            "amount": amount.cast("double"),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    row_count = F.sum("weight")
    statistics = [
        build_entry("numeric", name, lit(label), agg_func(f"value{i}"))
        for i, name in enumerate(numeric)
        for label, agg_func in _STATISTICS.items()
    ]
    entries = array(build_entry("total", "rows", lit("count"), row_count), *statistics)
    for key, name in zip(keys, groupings):
        group_entries = when(
            row_count > 0, array(build_entry("group", name, col(key), row_count))
        )
        entries = when(grouping(key) == 0, group_entries).otherwise(entries)
    grouped = (
        weighted_df.groupingSets([[], *[[key] for key in keys]], *keys)
        if keys
        else weighted_df.groupBy()
    )
    return grouped.agg(entries.alias("entries")).select(inline("entries"))


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls, blank strings and zeros in each column, as these commonly represent missing values."""

    def build_counts(name: str, data_type: object) -> Column:
        is_blank = trim(name) == "" if isinstance(data_type, StringType) else lit(False)
        is_zero = col(name) == 0 if isinstance(data_type, NumericType) else lit(False)
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(isnull(name)).alias("null_rows"),
            count_if(is_blank).alias("blank_rows"),
            count_if(is_zero).alias("zero_rows"),
        )

    column_counts = array(
        *[build_counts(field.name, field.dataType) for field in df.schema]
    )
    return df.agg(column_counts.alias("columns")).select(inline("columns"))


def join_coverage(sales: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Report per year how many sales the postcode join matches, duplicates or drops, and why they are dropped.

    ``repairable`` counts the dropped sales that would match if case and spaces in postcodes were ignored.
    """
    normalised_postcode = upper(replace("postcode", lit(" "))).alias("loose_postcode")
    matches = gazetteer.groupBy("postcode").agg(
        count_if(is_usable_postcode()).alias("usable"),
        bool_or(col("country").isin(*COVERED_COUNTRIES)).alias("covered"),
    )
    normalised_matches = (
        gazetteer.filter(is_usable_postcode())
        .select(normalised_postcode, lit(True).alias("loosely_usable"))
        .distinct()
    )
    usable_count = coalesce("usable", lit(0))
    outcome = (
        when(usable_count > 1, "fanned_out")
        .when(usable_count == 1, "located")
        .when(col("postcode") == "", "no_postcode")
        .when(isnull("covered"), "unknown_postcode")
        .when(col("covered"), "no_longitude")
        .otherwise("other_country")
    )
    sale_count = col("sale_count")
    return (
        price_totals(sales, "postcode", sale_year())
        .join(matches, "postcode", "left")
        .select("*", normalised_postcode)
        .join(normalised_matches, "loose_postcode", "left")
        .groupBy("sale_year", outcome.alias("outcome"))
        .agg(
            F.sum(sale_count).alias("sale_count"),
            F.sum("total_price").alias("total_price"),
            F.sum(sale_count * usable_count).alias("joined_rows"),
            F.sum(
                when((usable_count == 0) & col("loosely_usable"), sale_count).otherwise(
                    0
                )
            ).alias("repairable"),
        )
    )


def find_duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Find duplicate transaction ids. ``versions`` of 1 means a file was loaded twice; more means corrections."""

    def build_first_last_aggregates(
        first_id: str, last_id: str, first_price: str, last_price: str
    ) -> list[Column]:
        return [
            F.min(first_id).alias("first_db_id"),
            F.max(last_id).alias("last_db_id"),
            min_by(first_price, first_id).alias("first_price"),
            max_by(last_price, last_id).alias("last_price"),
        ]

    id_column = "transaction_unique_identifier"
    # Duplicates are rare, so find them by id first and compare only those rows field by field.
    duplicate_ids = (
        sales.groupBy(id_column).count().filter("count > 1").select(id_column)
    )
    versions = (
        join_summary(sales, duplicate_ids, [id_column], "left_semi")
        .groupBy(SALES_FORMAT.names)
        .agg(
            count("*").alias("copies"),
            *build_first_last_aggregates("db_id", "db_id", "price", "price"),
        )
    )
    return versions.groupBy(id_column).agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        *build_first_last_aggregates(
            "first_db_id", "last_db_id", "first_price", "last_price"
        ),
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Return the row count, total price and distinct id count per ``month_start``, to reconcile two table versions."""
    month = period_start("date_of_transfer", "M").alias("month_start")
    return sales.groupBy(month).agg(
        count("*").alias("sale_count"),
        F.sum("price").alias("total_price"),
        count_distinct("transaction_unique_identifier").alias("distinct_transactions"),
    )


def approximate_distinct_counts(
    df: DataFrame, keys: Sequence[str], column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the ``row_count`` and the approximate distinct count of each named column set, per key.

    The HyperLogLog sketches have 2^14 buckets, for a standard error below 1%, and are nearly exact for small groups.
    """
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), 14)).alias(name)
        for name, columns in column_sets.items()
    ]
    return df.groupBy(*keys).agg(count("*").alias("row_count"), *estimates)


def _to_column(value: str | Column) -> Column:
    return expr(value) if isinstance(value, str) else value


def _to_named_columns(column_specs: ColumnSpecs) -> dict[str, Column]:
    pairs = (
        column_specs.items()
        if isinstance(column_specs, Mapping)
        else zip(column_specs, column_specs)
    )
    return {name: _to_column(value) for name, value in pairs}
