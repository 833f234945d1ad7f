"""Table maintenance: gazetteer cleanup, new releases and corrections. Each operation is a single commit."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from hearthmap.functions.periods import sale_year
from hearthmap.operators.joins import KeyBloomFilter, lookup_join
from hearthmap.operators.ranking import get_latest_rows, with_row_number_no_shuffle
from hearthmap.operators.transactions import is_usable_postcode
from hearthmap.sources.lines import filter_accepted, parse_lines, filter_rejected
from hearthmap.sources.loading import file_year, assign_sequential_ids
from hearthmap.sources.price_database import (
    SALE_PARTITION_COLUMNS,
    PriceDatabase,
    get_max_id,
    lay_out_gazetteer,
    lay_out_sales,
)
from hearthmap.sources.schemas import GAZETTEER_FORMAT, SALES_FORMAT
from hearthmap.sources.scratch import materialise

SALE_KEY = "transaction_unique_identifier"

# Ordering columns that determine the latest change when a sale has several.
CHANGE_ORDER = ("published_at", "change_id")


def has_known_status() -> Column:
    """Return a predicate that is true if ``record_status`` is add (A), change (C) or delete (D)."""
    return col("record_status").isin("A", "C", "D")


def clean_gazetteer(
    database: PriceDatabase, backup_table: str | None = None
) -> DataFrame:
    """Remove postcodes that cannot be used to geocode a sale, and return the remaining rows.

    If ``backup_table`` is given, the full gazetteer is first copied to a new table with that name.
    """
    base_commit = database.gazetteer.head()
    gazetteer_df = database.gazetteer.read(base_commit)
    if backup_table is not None:
        if database.table(backup_table).exists():
            raise FileExistsError(f"there already is a table named {backup_table}")
        database.table(backup_table).replace(gazetteer_df)
    return database.gazetteer.replace(
        gazetteer_df.filter(is_usable_postcode()), base_commit
    )


def merge_changes(database: PriceDatabase, changes_df: DataFrame) -> DataFrame:
    """Merge a change feed into the sales table, and return the stored table with an ``origin`` column.

    The latest change for each sale replaces or deletes all of its stored rows. An updated sale keeps its lowest id, so
    its sample and fold assignments are stable. Only the affected year partitions are rewritten. Changes with an unknown
    status are quarantined. ``origin`` is ``kept``, ``updated`` or ``inserted``.

    Only rows that pass a Bloom filter on the changed keys are shuffled. The rest are already partitioned and sorted,
    and are copied without a shuffle.
    """
    sales_table = database.sales
    base_commit = sales_table.head()
    latest_changes_df = materialise(
        get_latest_rows(
            changes_df.filter(has_known_status()), [SALE_KEY], CHANGE_ORDER
        ),
        "changes",
    )
    changed_keys_df = latest_changes_df.select(SALE_KEY)
    bloom_filter = KeyBloomFilter(changed_keys_df, SALE_KEY)
    max_id = get_max_id(sales_table, base_commit)
    candidates_df = materialise(
        bloom_filter.mark(sales_table.read(base_commit), "_suspect").filter("_suspect"),
        "suspects",
    )
    matched_df = lookup_join(
        candidates_df.select(SALE_KEY, "db_id", "sale_year"),
        changed_keys_df,
        SALE_KEY,
        "left_semi",
    )
    matched_df = materialise(
        matched_df.groupBy(SALE_KEY, "sale_year").agg(F.min("db_id").alias("db_id")),
        "replaced",
    )
    old_ids_df = matched_df.groupBy(SALE_KEY).agg(F.min("db_id").alias("old_id"))
    upserts_df = latest_changes_df.filter("record_status != 'D'").join(
        old_ids_df, SALE_KEY, "left"
    )
    upserts_df = _assign_missing_ids(upserts_df, SALE_KEY, max_id)

    affected_years = (
        matched_df.select("sale_year")
        .union(upserts_df.select(sale_year()))
        .agg(collect_set("sale_year"))
        .first()[0]
    )
    false_positives_df = lookup_join(
        candidates_df.filter(col("sale_year").isin(affected_years)),
        changed_keys_df,
        SALE_KEY,
        "left_anti",
    )
    kept_tag = lit("kept").alias("_part")
    changed_tag = lit("changed").alias("_part")
    upserts_df = upserts_df.select(changed_tag, "db_id", *SALES_FORMAT.names)
    merged_df = lay_out_sales(
        false_positives_df.select(kept_tag, "*").unionByName(
            upserts_df, allowMissingColumns=True
        ),
        "_part",
    )
    if affected_years:
        # Scan each year separately so that no task has to sort files from multiple years.
        existing_df = reduce(
            DataFrame.union,
            [sales_table.read_partition(year, base_commit) for year in affected_years],
        )
        unchanged_df = (
            bloom_filter.mark(existing_df, "_suspect")
            .filter("NOT _suspect")
            .select(kept_tag, *existing_df.columns)
        )
        merged_df = merged_df.unionByName(unchanged_df).sortWithinPartitions(
            "_part", *SALE_PARTITION_COLUMNS, "postcode", "db_id"
        )
    database.rejected_changes.append_unseen(changes_df.filter(~has_known_status()))
    staged = sales_table.stage(merged_df, "_part")
    commit = sales_table.replace_partitions(staged, affected_years, base_commit)

    # Changed rows are written to separate folders, so they can be identified without a join.
    changed_folders = staged.only("changed").folders
    kept_df = sales_table.read(
        replace(
            commit,
            folders=[
                folder for folder in commit.folders if folder not in changed_folders
            ],
        )
    )
    origin = when(col("db_id") > max_id, "inserted").otherwise("updated")
    changed_df = sales_table.read(replace(commit, folders=changed_folders)).withColumn(
        "origin", origin
    )
    return kept_df.withColumn("origin", lit("kept")).union(changed_df)


def replace_year(database: PriceDatabase, lines_df: DataFrame, year: int) -> bool:
    """Overwrite one year's sales partition from that year's file, without rewriting the other years.

    Lines that are invalid or dated in another year are quarantined. Returns False and changes nothing if the file has
    already been applied.
    """
    base_commit = database.sales.head()
    parsed_df = parse_lines(
        lines_df.filter(col("file_name").isin(database.yearly_files([year]))),
        SALES_FORMAT,
    )
    reject_reason = coalesce(
        "problem", when(F.year("date_of_transfer") != year, "other_year")
    )
    parsed_df = assign_sequential_ids(
        parsed_df.withColumn("problem", reject_reason),
        get_max_id(database.sales, base_commit),
    )
    database.rejected_sales.append_unseen(filter_rejected(parsed_df))
    new_sales_df = filter_accepted(parsed_df).select("*", file_year())
    if _have_same_rows(
        new_sales_df,
        database.sales.read(base_commit).filter(col("sale_year") == year),
        SALES_FORMAT.names,
    ):
        return False
    database.sales.replace_partitions(lay_out_sales(new_sales_df), [year], base_commit)
    return True


def upsert_gazetteer_release(database: PriceDatabase, lines_df: DataFrame) -> DataFrame:
    """Upsert a gazetteer release by ``postcode``, and return each postcode's ``outcome`` and ``old_status``.

    Both sides are deduplicated by postcode, keeping the last line of the release and the last stored row. No postcode
    is cleaned or deleted.
    """
    base_commit = database.gazetteer.head()
    parsed_df = materialise(parse_lines(lines_df, GAZETTEER_FORMAT), "release")
    fields = struct(*[name for name in GAZETTEER_FORMAT.names if name != "postcode"])
    release_df = get_latest_rows(
        filter_accepted(parsed_df), ["postcode"], ["line_id"]
    ).select("postcode", fields.alias("new"))
    existing_df = get_latest_rows(
        database.gazetteer.read(base_commit), ["postcode"], ["db_id"]
    )
    existing_df = existing_df.select(
        "postcode", col("db_id").alias("old_id"), fields.alias("old")
    )
    joined_df = _assign_missing_ids(
        existing_df.join(release_df, "postcode", "full"),
        "postcode",
        get_max_id(database.gazetteer, base_commit),
    )
    merged_df = joined_df.withColumn("fields", coalesce("new", "old")).select(
        "db_id", "postcode", "fields.*"
    )
    database.rejected_postcodes.append_unseen(filter_rejected(parsed_df))
    database.gazetteer.replace(lay_out_gazetteer(merged_df), base_commit)
    outcome = (
        when(isnull("old"), "new")
        .when(isnull("new"), "not_listed")
        .when(expr("old.status != new.status"), "status_changed")
        .when(
            expr("old.lattitude != new.lattitude OR old.longitude != new.longitude"),
            "moved",
        )
        .otherwise("same")
    )
    return joined_df.select(
        "postcode", outcome.alias("outcome"), col("old.status").alias("old_status")
    )


def _assign_missing_ids(df: DataFrame, key_column: str, max_id: int) -> DataFrame:
    """Add ``db_id``, reusing ``old_id`` where present and otherwise assigning sequential ids after ``max_id``."""
    numbered_df = with_row_number_no_shuffle(
        df.withColumn("_is_new", isnull("old_id")), [key_column], "db_id", ["_is_new"]
    )
    return numbered_df.withColumn(
        "db_id", coalesce("old_id", col("db_id") + max_id)
    ).drop("_is_new")


def _have_same_rows(
    left_df: DataFrame, right_df: DataFrame, columns: list[str]
) -> bool:
    signed_df = left_df.selectExpr(*columns, "1 AS _sign").union(
        right_df.selectExpr(*columns, "-1 AS _sign")
    )
    return (
        signed_df.groupBy(columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .filter("_surplus != 0")
        .isEmpty()
    )
