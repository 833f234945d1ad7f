"""Tests for parsing and validating raw lines. The malformed lines are synthetic."""

import csv
import datetime as dt
from decimal import Decimal
from itertools import product

import pytest

from hearthmap.sources.lines import cast_and_validate_fields, parse_lines, read_lines
from hearthmap.sources.schemas import (
    GAZETTEER_FORMAT,
    SALES_FORMAT,
    FileFormat,
    code_field,
    unsigned_field,
)
from tests.awkward import make_postcode_line, make_sale_line
from tests.support import to_sorted_tuples


def collect_checked_lines(spark, lines, file_format):
    lines_df = spark.createDataFrame(
        list(enumerate(lines)), "line_id long, line_text string"
    )
    return parse_lines(lines_df, file_format).orderBy("line_id").collect()


def test_sale_line_validation_errors(spark):
    cases = {
        make_sale_line(): None,
        make_sale_line().replace('"', ""): None,
        make_sale_line(price="4294967295 "): None,
        make_sale_line(street="C:\\Nope"): None,
        "": "shape",
        make_sale_line() + ",": "shape",
        make_sale_line() + ',"open': "shape",
        make_sale_line() + " ": "shape",
        make_sale_line(street='"A"B"'): "shape",
        make_sale_line(price="4294967296"): "price",
        make_sale_line(price="9" * 40): "price",
        make_sale_line(price="+1"): "price",
        make_sale_line(price=" 1"): "price",
        make_sale_line(price="١٢"): "price",
        make_sale_line(price="1\u2028"): "price",
        make_sale_line(price="1.0", postcode="TOO LONG!"): "price",
        make_sale_line(date_of_transfer="2021-2-3"): "date_of_transfer",
        make_sale_line(date_of_transfer="2021-02-03T00:00"): "date_of_transfer",
        make_sale_line(date_of_transfer="1900-02-29"): "date_of_transfer",
        make_sale_line(date_of_transfer="0000-01-01"): "date_of_transfer",
        make_sale_line(street="\\N  "): "street",
        make_sale_line(street='"' + 'x""' * 30_000 + '"'): "street",
    }
    assert [
        row.problem for row in collect_checked_lines(spark, cases, SALES_FORMAT)
    ] == list(cases.values())


def test_sale_fields_are_unquoted_and_cast(spark):
    line = make_sale_line(
        street='" THE ""MEWS"", TŶ  "',
        locality='A""B',
        price='"007"',
        date_of_transfer="1500-03-01 0:00",
    )
    (row,) = collect_checked_lines(spark, [line], SALES_FORMAT)
    assert (row.street, row.locality, row.county) == (' THE "MEWS", TŶ', 'A""B', "")
    assert (row.price, row.date_of_transfer, row.bad_fields) == (
        7,
        dt.date(1500, 3, 1),
        [],
    )


def test_parsing_matches_strict_csv_reader_for_all_short_lines(spark):
    def parse_strict_csv(line):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            return None
        return (
            tuple(field.rstrip(" ") for field in fields) if len(fields) == 2 else None
        )

    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a," ', repeat=length)
    ]
    rows = collect_checked_lines(
        spark,
        lines,
        FileFormat((code_field("one", 9), code_field("two", 9)), quoted=True),
    )
    assert [None if row.problem else (row.one, row.two) for row in rows] == list(
        map(parse_strict_csv, lines)
    )


def test_gazetteer_fields_are_cast_and_validated(spark):
    valid_line = make_postcode_line(
        easting="",
        northing="\\N",
        lattitude="1.000000005",
        longitude="-0." + "9" * 60,
        outcode='"A"',
    )
    invalid_line = make_postcode_line(
        status="Live",
        easting="x",
        lattitude="999.999999995",
        longitude="1.",
        incode="\\N",
    )
    valid_row, invalid_row = collect_checked_lines(
        spark, [valid_line, invalid_line], GAZETTEER_FORMAT
    )
    assert (
        valid_row.problem,
        valid_row.easting,
        valid_row.northing,
        valid_row.outcode,
    ) == (None, None, None, '"A"')
    assert (valid_row.lattitude, valid_row.longitude) == (
        Decimal("1.00000001"),
        Decimal(-1),
    )
    assert invalid_row.bad_fields == [
        "status",
        "easting",
        "lattitude",
        "longitude",
        "incode",
    ]


def test_validates_already_typed_rows(spark):
    df = spark.createDataFrame(
        [(1, None, "ab"), (2, -5, None)], "n int, size long, name string"
    )
    validated_df = cast_and_validate_fields(
        df, [unsigned_field("size", nullable=True), code_field("name", 2)]
    )
    assert to_sorted_tuples(validated_df.select("n", "bad_fields")) == [
        (1, []),
        (2, ["size", "name"]),
    ]


def test_reads_all_lines_from_files_and_directories(spark, tmp_path):
    (tmp_path / "a b+c.csv").write_text("one\n\nthree")
    (tmp_path / "parts.csv").mkdir()
    (tmp_path / "parts.csv" / "part-0").write_text("four\n")
    (tmp_path / "other.csv").write_text("five\n")
    lines_df = read_lines(spark, str(tmp_path), ["a b+c.csv", "parts.csv"])
    expected = [
        ("a b+c.csv", ""),
        ("a b+c.csv", "one"),
        ("a b+c.csv", "three"),
        ("parts.csv", "four"),
    ]
    assert to_sorted_tuples(lines_df.drop("line_id")) == expected
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path), ["absent.csv"])
