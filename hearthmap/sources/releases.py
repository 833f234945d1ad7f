"""Refresh a price database from the change feed and record the baseline revisions made by each release."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    isnull,
    lag,
    struct,
    when,
)

from hearthmap.functions.periods import period_start
from hearthmap.operators.joins import lookup_join
from hearthmap.operators.ranking import get_latest_rows
from hearthmap.operators.transactions import transactions, usable_postcodes
from hearthmap.operators.trends import monthly_baseline
from hearthmap.sources.maintenance import (
    CHANGE_ORDER,
    SALE_KEY,
    has_known_status,
    merge_changes,
)
from hearthmap.sources.price_database import PriceDatabase
from hearthmap.sources.scratch import materialise, scratch_scope

REVISIONS = "baseline_revisions"
APPLIED_CHANGES = "applied_changes"

_FACTS = ("date_of_transfer", "property_type", "postcode", "price")
_GROUP = ("month_start", "property_type")
_BALANCES = ("sales", "prices", "located")


def refresh(database: PriceDatabase, changes_df: DataFrame) -> DataFrame:
    """Apply a change feed to the sales, located sales and monthly baseline, and return all release deltas to date.

    The tables are updated atomically. The database tracks the last change applied to each sale and skips any that are
    not newer, so a feed can safely repeat or overlap an earlier one. Changes with an unknown status are quarantined.
    """
    applied_table = database.table(APPLIED_CHANGES)
    revisions_table = database.table(REVISIONS)
    with scratch_scope(database.spark), database.transaction():
        applied_table.create_if_absent(
            f"{SALE_KEY} string, published_at timestamp, change_id bigint"
        )
        last_applied_df = (
            applied_table.read()
            .groupBy(SALE_KEY)
            .agg(F.max(struct(*CHANGE_ORDER)).alias("applied"))
        )
        latest_per_release_df = get_latest_rows(
            changes_df.filter(has_known_status()),
            [SALE_KEY, "published_at"],
            ["change_id"],
        )
        is_new = isnull("applied") | (struct(*CHANGE_ORDER) > col("applied"))
        new_changes_df = materialise(
            latest_per_release_df.join(last_applied_df, SALE_KEY, "left")
            .filter(is_new)
            .select(changes_df.columns),
            "new-changes",
        )

        gazetteer_df = database.gazetteer.read()
        revisions_table.append(
            compute_release_deltas(database.sales.read(), gazetteer_df, new_changes_df)
        )
        applied_table.append(new_changes_df.select(SALE_KEY, *CHANGE_ORDER))
        merge_changes(
            database, new_changes_df.union(changes_df.filter(~has_known_status()))
        )
        database.located_sales.replace(
            transactions(database.sales.read(), gazetteer_df)
        )
        database.monthly_baseline.replace(monthly_baseline(database.sales.read()))
    return revisions_table.read()


def compute_release_deltas(
    sales_df: DataFrame, gazetteer_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Compute how each release changes the sale count or total price per ``month_start`` and ``property_type``.

    ``changes_df`` must have at most one row per sale and ``published_at``. Returns ``old_count``, ``new_count``,
    ``old_mean``, ``new_mean`` and the group's ``located_count`` after the release. Releases are not replayed: each
    change emits a -1 delta for the sale's previous state and a +1 delta for its new state, and running sums over those
    deltas give every intermediate total.
    """
    history_window = Window.partitionBy(SALE_KEY).orderBy("published_at")
    sale_state = when(col("record_status") != "D", struct(*_FACTS))
    transitions_df = changes_df.select(
        "published_at",
        sale_state.alias("new"),
        lag(sale_state).over(history_window).alias("old"),
    )
    first_changes_df = changes_df.groupBy(SALE_KEY).agg(
        F.min("published_at").alias("replaced_at")
    )
    existing_df = lookup_join(
        sales_df.select(SALE_KEY, *_FACTS), first_changes_df, SALE_KEY, "left"
    )

    # Deltas with a null ``published_at`` provide the initial totals, before any release is applied.
    existing_deltas_df = existing_df.selectExpr(
        "stack(2, timestamp(NULL), 1, replaced_at, -1) AS (published_at, sign)", *_FACTS
    )
    change_deltas_df = transitions_df.selectExpr(
        "published_at", "stack(2, 1, new, -1, old) AS (sign, sale)"
    ).dropna(subset="sale")
    deltas_df = existing_deltas_df.filter("sign = 1 OR published_at IS NOT NULL").union(
        change_deltas_df.select("published_at", "sign", "sale.*")
    )
    postcode_counts_df = (
        usable_postcodes(gazetteer_df)
        .groupBy("postcode")
        .agg(count("*").alias("listings"))
    )
    cumulative_window = Window.partitionBy(*_GROUP).orderBy(
        asc_nulls_first("published_at")
    )
    return (
        deltas_df.withColumn("month_start", period_start("date_of_transfer", "M"))
        .groupBy("published_at", *_GROUP, "postcode")
        .agg(F.sum("sign").alias("sales"), expr("sum(sign * price) AS prices"))
        .join(postcode_counts_df, "postcode", "left")
        .withColumn("located", expr("sales * zeroifnull(listings)"))
        .groupBy("published_at", *_GROUP)
        .agg(*[F.sum(name).alias(name) for name in _BALANCES])
        .withColumns(
            {f"all_{name}": F.sum(name).over(cumulative_window) for name in _BALANCES}
        )
        .filter("published_at IS NOT NULL AND (sales != 0 OR prices != 0)")
        .selectExpr(
            "published_at",
            *_GROUP,
            "all_sales - sales AS old_count",
            "all_sales AS new_count",
            "try_divide(all_prices - prices, all_sales - sales) AS old_mean",
            "try_divide(all_prices, all_sales) AS new_mean",
            "all_located AS located_count",
        )
    )
