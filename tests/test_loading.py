"""Tests for loading and maintaining a price database. The sales and the malformed lines are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, expr, lit

from hearthmap.operators.transactions import (
    filter_by_date_range,
    filter_by_property_type,
    transactions,
)
from hearthmap.operators.trends import monthly_baseline
from hearthmap.sources import loading, maintenance, releases
from hearthmap.sources.dataset import Dataset
from hearthmap.sources.lines import read_lines
from hearthmap.sources.price_database import PriceDatabase
from hearthmap.sources.schemas import SALES_FORMAT
from tests.awkward import make_postcode_line, make_sale_line
from tests.support import to_sorted_tuples, count_scanned_rows, stages_of


@pytest.fixture
def database(spark, tmp_path):
    return PriceDatabase(spark, str(tmp_path / "database"))


@pytest.fixture
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


@pytest.fixture
def source(tmp_path) -> str:
    files = {
        "pp-1995.csv": [make_sale_line(price="1"), make_sale_line(price="1"), ""],
        "pp-1996.csv": [make_sale_line(price="x")],
        "pp-1997.csv": [make_sale_line(price="20", postcode="XX9 9XX"), "cut off"],
        "pp-2022.csv": [make_sale_line(price="300")],
        "pp-2023.csv": [make_sale_line(price="4000")],
        "postcodes.csv": [
            make_postcode_line(),
            make_postcode_line(),
            make_postcode_line(country="Scotland"),
            "short",
        ],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
    return str(tmp_path)


EXPECTED_LOADED_ROWS = [(1, 1995, 1), (2, 1995, 1), (3, 1997, 20), (4, 2022, 300)]
EXPECTED_REJECTED_ROWS = [
    ("pp-1995.csv", "", "shape"),
    ("pp-1996.csv", make_sale_line(price="x"), "price"),
    ("pp-1997.csv", "cut off", "shape"),
]


def assert_loaded_once(database: PriceDatabase) -> None:
    assert (
        to_sorted_tuples(database.sales.read().select("db_id", "file_year", "price"))
        == EXPECTED_LOADED_ROWS
    )
    assert (
        to_sorted_tuples(database.rejected_sales.read().drop("line_id"))
        == EXPECTED_REJECTED_ROWS
    )


def test_build_database_is_idempotent(database, source):
    for _ in range(2):
        assert to_sorted_tuples(loading.build_database(database, source)) == [
            ("postcodes_clean", 2, None),
            ("postcodes_loaded", 3, None),
            ("postcodes_rejected", 1, None),
            ("sales_loaded", 4, 322),
            ("sales_located", 6, 604),
            ("sales_rejected", 3, None),
        ]
    assert_loaded_once(database)


@pytest.mark.parametrize(
    "load", [loading.load_sales, loading.resume_load, loading.build_database]
)
def test_rejects_unpublished_years(database, source, load):
    with pytest.raises(ValueError):
        load(database, source, [2022, 2023])
    assert database.table_names() == []


def test_database_supports_custom_year_range(spark, source, tmp_path):
    database = PriceDatabase(spark, str(tmp_path / "database"), range(2022, 2025))
    assert to_sorted_tuples(
        loading.load_sales(database, source).select("file_year", "price")
    ) == [(2022, 300), (2023, 4000)]


def test_load_resumes_after_interruption_between_rejects_and_sales_commits(
    spark, database, source
):
    for staged_file in loading.stage_missing_files(database, source, files_per_job=3):
        if staged_file.name == "pp-1997.csv":
            database.rejected_sales.append_once(staged_file.rejects, staged_file.name)
            break
        staged_file.commit()
    assert database.sales.read().count() == 2
    reopened_database = PriceDatabase(spark, database.folder)
    assert loading.resume_load(reopened_database, source) == [
        "pp-1997.csv",
        "pp-2022.csv",
    ]
    assert loading.resume_load(reopened_database, source) == []
    assert_loaded_once(reopened_database)
    report = to_sorted_tuples(
        loading.build_load_report(
            PriceDatabase(spark, database.folder, range(1995, 1999))
        )
    )
    assert report == [
        (1995, 2, 1, 2),
        (1996, 0, 1, 0),
        (1997, 1, 1, 20),
        (1998, 0, 0, 0),
    ]


def test_resume_after_full_load_adds_only_new_years(database, source):
    loading.load_sales(database, source, [1995, 1996, 1998])
    assert loading.resume_load(database, source) == ["pp-1997.csv", "pp-2022.csv"]
    assert_loaded_once(database)


def test_appended_rows_continue_id_sequence(spark, database, source):
    for name in ("pp-2022.csv", "pp-1996.csv", "pp-1995.csv", "pp-2022.csv"):
        loading.append_sales(database, read_lines(spark, source, [name]))
    assert to_sorted_tuples(database.sales.read().select("db_id", "price")) == [
        (1, 300),
        (2, 1),
        (3, 1),
        (4, 300),
    ]


def test_postcode_type_and_date_filters_each_skip_most_stored_rows(
    spark, database, folders
):
    sales_df = Dataset(spark, folders["sf0.01"]).sales
    stored_df = database.import_sales(sales_df)
    rare_postcode = (
        sales_df.groupBy("postcode")
        .count()
        .filter("count <= 8")
        .orderBy(desc("count"), "postcode")
        .first()
        .postcode
    )
    cases = [
        (stored_df.filter(col("postcode") == rare_postcode), 0.15),
        (filter_by_property_type(stored_df, "D"), 0.35),
        (filter_by_date_range(stored_df, "2007-12-01", "2008-02-29"), 0.15),
    ]
    for filtered_df, max_scan_fraction in cases:
        assert (
            0 < count_scanned_rows(filtered_df) < max_scan_fraction * sales_df.count()
        )


def test_empty_and_case_variant_property_types_remain_distinct(database, data):
    property_type_col = expr("array('', 'd', 'D', 'X')[pmod(db_id, 4)]")
    sales_df = data.sales.withColumn("property_type", property_type_col)
    stored_df = database.import_sales(sales_df)
    assert to_sorted_tuples(stored_df.select(sales_df.columns)) == to_sorted_tuples(
        sales_df
    )
    for property_type in ("", "d", "D"):
        assert to_sorted_tuples(
            filter_by_property_type(stored_df, property_type).select("db_id")
        ) == to_sorted_tuples(
            filter_by_property_type(sales_df, property_type).select("db_id")
        )


def test_append_typed_sales_assigns_new_ids(database, source, data):
    loading.load_sales(database, source)
    loading.append_typed_sales(database, data.sales)
    stored_df = database.sales.read()
    assert to_sorted_tuples(stored_df.select("db_id")) == [
        (n + 1,) for n in range(4 + data.sales.count())
    ]
    assert to_sorted_tuples(
        stored_df.filter("db_id > 4").select(SALES_FORMAT.names)
    ) == to_sorted_tuples(data.sales.drop("db_id"))


def test_appended_sales_compress_below_raw_identifier_size(spark, database, data):
    sales_df = spark.range(50_000).crossJoin(data.sales.limit(1))
    loading.append_typed_sales(
        database, sales_df.withColumn(maintenance.SALE_KEY, expr("md5(string(id))"))
    )
    footers = [
        pq.read_metadata(path.removeprefix("file://"))
        for path in database.sales.read().inputFiles()
    ]
    assert sum(footer.num_rows for footer in footers) == 50_000
    column_chunks = [
        footer.row_group(0).column(index)
        for footer in footers
        for index in range(footer.num_columns)
    ]
    assert sum(chunk.total_compressed_size for chunk in column_chunks) < 50_000 * 24


def test_refresh_is_atomic_and_idempotent(database, data, monkeypatch):
    def snapshot_tables():
        return {
            name: to_sorted_tuples(database.table(name).read().drop("geometry"))
            for name in database.table_names()
        }

    database.import_sales(data.sales)
    database.import_gazetteer(data.gazetteer)
    before = snapshot_tables()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(releases, "monthly_baseline", lambda sales: 1 / 0)
        releases.refresh(database, data.sale_changes)
    assert snapshot_tables() == before

    assert releases.refresh(database, data.sale_changes).count() > 0
    after = snapshot_tables()
    sales_df = database.sales.read()
    assert after["pp_data"] != before["pp_data"] and len(after["rejected_changes"]) == 2
    assert after["monthly_baseline"] == to_sorted_tuples(monthly_baseline(sales_df))
    assert after["located_sales"] == to_sorted_tuples(
        transactions(sales_df, data.gazetteer).drop("geometry")
    )
    releases.refresh(database, data.sale_changes)
    assert snapshot_tables() == after


def test_clean_gazetteer_rejects_existing_backup_name_and_is_idempotent(database, data):
    original_rows = to_sorted_tuples(database.import_gazetteer(data.gazetteer))
    cleaned_rows = to_sorted_tuples(maintenance.clean_gazetteer(database, "before"))
    for existing_name in ("before", "postcode_data"):
        with pytest.raises(FileExistsError):
            maintenance.clean_gazetteer(database, existing_name)
    assert (
        to_sorted_tuples(maintenance.clean_gazetteer(database))
        == cleaned_rows
        != original_rows
    )
    assert to_sorted_tuples(database.table("before").read()) == original_rows


def test_merge_changes_is_idempotent(database, data):
    database.import_sales(data.sales)
    snapshots = []
    for _ in range(2):
        maintenance.merge_changes(database, data.sale_changes)
        snapshots.append(
            to_sorted_tuples(database.sales.read().select("db_id", *SALES_FORMAT.names))
        )
    assert snapshots[0] == snapshots[1]
    assert to_sorted_tuples(database.rejected_changes.read().select("change_id")) == [
        (7,),
        (8,),
    ]


@pytest.fixture
def feed(spark, database, data):
    """Store 20,000 sales over two years and return a change feed for every 100th: every 200th is deleted, the rest updated."""
    overrides = {
        maintenance.SALE_KEY: expr("string(id)"),
        "postcode": expr("string(id % 97)"),
    }
    overrides["date_of_transfer"] = expr("make_date(2020 + id % 3 % 2, 1, 1)")
    template_row = data.sales.first()
    sales_df = spark.range(20_000).withColumns(
        {name: lit(template_row[name]).cast(dtype) for name, dtype in data.sales.dtypes}
    )
    sales_df = sales_df.withColumns(overrides | {"db_id": col("id")})
    database.import_sales(sales_df)
    change_columns = {
        "change_id": col("id"),
        "published_at": expr("timestamp'2023-01-01'"),
    }
    change_columns["record_status"] = expr("if(id % 200 = 0, 'D', 'C')")
    return (
        sales_df.filter("id % 100 = 0").withColumns(change_columns).drop("id", "db_id")
    )


EXPECTED_MERGED_ORIGINS = [
    (n, "kept" if n % 100 else "updated") for n in range(20_000) if n % 200
]


def test_merge_does_not_shuffle_unchanged_sales_and_preserves_sort_order(
    spark, database, feed, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    with stages_of(spark) as stages:
        origins = to_sorted_tuples(
            maintenance.merge_changes(database, feed).select("db_id", "origin")
        )
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 5000
    assert origins == EXPECTED_MERGED_ORIGINS
    for path in database.sales.read().inputFiles():
        postcodes = (
            pq.ParquetFile(path.removeprefix("file://"))
            .read(["postcode"])["postcode"]
            .to_pylist()
        )
        assert postcodes == sorted(postcodes)


def test_merge_is_exact_when_key_filter_is_saturated(database, feed, monkeypatch):
    monkeypatch.setattr("hearthmap.operators.joins._MAX_FILTER_WORDS", 4)
    assert (
        to_sorted_tuples(
            maintenance.merge_changes(database, feed).select("db_id", "origin")
        )
        == EXPECTED_MERGED_ORIGINS
    )


def test_replace_year_does_not_rewrite_other_partitions(database, data):
    def list_other_partition_files():
        return {
            path
            for path in database.sales.read().inputFiles()
            if "sale_year=2022" not in path
        }

    max_id = max(to_sorted_tuples(database.import_sales(data.sales).select("db_id")))[0]
    files_before = list_other_partition_files()
    assert [
        maintenance.replace_year(database, data.sale_lines, 2022) for _ in range(2)
    ] == [True, False]
    assert list_other_partition_files() == files_before
    new_ids = to_sorted_tuples(
        database.sales.read().filter("sale_year = 2022").select("db_id")
    )
    assert new_ids == [(max_id + n,) for n in range(1, 5)]
    reject_counts = dict(
        database.rejected_sales.read().groupBy("problem").count().collect()
    )
    assert reject_counts == {
        "shape": 4,
        "other_year": 1,
        "price": 1,
        "locality": 1,
        "date_of_transfer": 1,
    }


def test_gazetteer_upsert_preserves_ids_and_quarantines_invalid_lines_once(
    database, data
):
    old_ids = dict(
        to_sorted_tuples(
            database.import_gazetteer(data.gazetteer).select("postcode", "db_id")
        )
    )
    for _ in range(2):
        maintenance.upsert_gazetteer_release(database, data.gazetteer_lines)
    new_ids = dict(database.gazetteer.read().select("postcode", "db_id").collect())
    assert new_ids == old_ids | {'"NEW"': max(old_ids.values()) + 1}
    assert database.rejected_postcodes.read().count() == 5
