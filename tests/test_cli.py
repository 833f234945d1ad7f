import re

import pyarrow.parquet as pq
import pytest

from hearthmap.cli import main
from hearthmap.plans.catalogue import JOBS
from tests.awkward import make_postcode_line, make_sale_line


def test_jobs_lists_every_job_with_description(capsys):
    main(["jobs"])
    listed_jobs = [
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(JOBS)


def test_run_writes_tables_queryable_with_sql(spark, folders, tmp_path, capsys):
    database_path = str(tmp_path / "database")
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "validate_requests",
            folders["awkward"],
            "--target",
            database_path,
            "--output",
            output_path,
        ]
    )
    assert pq.read_table(output_path).num_rows == 17
    main(
        ["sql", database_path, "SELECT concat(count(*), ' bad') FROM rejected_requests"]
    )
    assert "6 bad" in capsys.readouterr().out


def test_set_option_updates_session_config(spark, tmp_path, capsys):
    main(
        [
            "sql",
            str(tmp_path),
            "SET hearthmap.greeting",
            "--set",
            "hearthmap.greeting",
            "hello",
        ]
    )
    assert "hello" in capsys.readouterr().out


def test_load_prints_yearly_summary(spark, tmp_path, capsys):
    (tmp_path / "pp-1995.csv").write_text(make_sale_line(price="4321"))
    main(["load", str(tmp_path), str(tmp_path / "database"), "--years", "1995", "1996"])
    assert "4321" in capsys.readouterr().out


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> str:
    """Build a database from synthetic CSVs (one sale per month, January to June, 2000-2002) and return its path."""
    source_dir = tmp_path_factory.mktemp("csv")
    for year in (2000, 2001, 2002):
        sales = [
            make_sale_line(
                price=f"{year}{month}0",
                date_of_transfer=f"{year}-0{month}-15",
                postcode="A1",
                property_type="D",
            )
            for month in range(1, 7)
        ]
        (source_dir / f"pp-{year}.csv").write_text("\n".join(sales))
    (source_dir / "postcodes.csv").write_text(
        make_postcode_line(postcode="A1", lattitude="52.2", longitude="0.1")
    )
    main(["build", str(source_dir), str(source_dir / "database")])
    return str(source_dir / "database")


@pytest.fixture
def result_of(tmp_path):
    def run_cli(*args: str) -> list[dict]:
        output_path = str(tmp_path / str(len(list(tmp_path.iterdir()))))
        main([*args, "--output", output_path])
        return pq.read_table(output_path).to_pylist()

    return run_cli


def test_run_accepts_params_and_prunes_year_partitions(built, result_of, plans):
    rows = result_of(
        "run",
        "filter_date_range",
        built,
        "--param",
        "dates",
        '["2001-03-01", "2001-04-30"]',
    )
    assert sorted(row["price"] for row in rows) == [200130, 200140]
    assert re.search(
        r"PartitionFilters: \[[^]]*sale_year#\d+ >= 2001[^]]*sale_year#\d+ <= 2001",
        plans[-1],
    )


def test_batch_and_single_property_valuation_from_database(built, folders, result_of):
    assert 18 in {
        row["training_rows"]
        for row in result_of("run", "predict_prices", built, folders["awkward"])
    }
    (row,) = result_of(
        "value",
        built,
        folders["awkward"],
        "--property",
        "52.2",
        "0.1",
        "2001-03-02",
        "D",
    )
    assert (row["status"], row["monthly_average"], row["mean"]) == (
        "ok",
        200130,
        pytest.approx(200130),
    )


def test_report_summarises_bounding_box_and_prunes_year_partitions(
    built, folders, result_of, plans
):
    report_args = "--box 52 53 -1 1 --dates 2002-01-01 2002-12-31 --type D --period Q -k 2".split()
    rows = result_of("report", built, folders["awkward"], *report_args)
    report = {(row["section"], row["label"]): row["amount"] for row in rows}
    assert (
        report["total", "count"],
        report["price", "max"],
        report["trend", "2002-04-01"],
    ) == (6, 200260, 200250)
    assert sorted(label for section, label in report if section == "nearest") == [
        "1",
        "2",
    ]
    (partition_filters,) = re.findall(
        r"pp_data/data.*PartitionFilters: (.*), PushedFilters", "".join(plans)
    )
    assert "2002" in partition_filters


@pytest.mark.parametrize(
    "arguments",
    [
        "run nothing x",
        "run group_count x --target y",
        "run limit_rows x --param size 3",
        "load x y --years 1",
        "report x y --type D",
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
