import gzip
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from hearthmap.llm.record_files import RangeRead, coalesce_reads, new_file
from hearthmap.llm.warc import write_archive
from tests.llm.support import collect_row_counts, generate_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHARED_HTML = "é" * 50
# The third page's payload mimics a WARC record boundary.
ROWS = [
    (7, "http://example.com/7", SHARED_HTML),
    (3, "http://example.com/é 3\r\nWARC-Type: x", SHARED_HTML),
    (4, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (5, "", "x" * 99),
    (6, "http://example.com/6", "x" * 99),
    (8, "http://example.com/8", None),
    (9, "http://example.com/9", generate_text(900_000, 1)),
    (None, "http://example.com/none", SHARED_HTML),
    (None, "http://example.com/alone", "y" * 100),
    *[
        (7, "http://example.com/7", SHARED_HTML),
        (10, "http://example.com/10", "z" * 100),
    ]
    * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_archive(
        table(spark, ROWS, PAGES_SCHEMA),
        str(tmp_path_factory.mktemp("warc") / "my archive"),
    )


def test_every_page_has_a_record_and_only_large_duplicates_are_revisits(archive):
    expected = []
    for page_id, _, html in ROWS:
        payload = (html or "").encode()
        refers_to = 3 if html == SHARED_HTML and page_id != 3 else None
        record_type = "revisit" if refers_to else "response"
        expected.append(
            (page_id, record_type, refers_to, len(payload), sha256(payload).hexdigest())
        )
    assert collect_row_counts(archive.records().drop("url", "payload")) == Counter(
        expected
    )


def test_pages_round_trip_and_filtered_reads_resolve_revisits(archive, either_join):
    assert collect_row_counts(archive.pages()) == Counter(
        (page_id, url, html or "") for page_id, url, html in ROWS
    )
    assert collect_row_counts(archive.pages("url LIKE '%/none'")) == {
        (None, "http://example.com/none", SHARED_HTML): 1
    }


def test_files_are_valid_warc_and_revisits_reference_stored_responses(archive):
    records = []
    for path in Path(archive.folder).glob("*.warc.gz"):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            records.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            remaining = remaining[int(records[-1]["Content-Length"]) :]
            assert header.startswith(b"WARC/1.1\r\n") and remaining.startswith(
                b"\r\n\r\n"
            )
            remaining = remaining[4:]
    responses_by_id = {
        record["WARC-Record-ID"]: record
        for record in records
        if record["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == 4 and sum(
        record["WARC-Type"] != "warcinfo" for record in records
    ) == len(ROWS)
    for revisit in revisits:
        response = responses_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert (
            response["WARC-Target-URI"]
            == "http://example.com/é%203%0D%0AWARC-Type:%20x"
        )


def test_filtered_read_skips_corrupt_record_but_full_read_and_overwrite_raise(
    spark, tmp_path
):
    small_archive = write_archive(table(spark, ROWS[2:6], PAGES_SCHEMA), str(tmp_path))
    index_entry = small_archive.index.filter("page_id = 5").first()
    with open(tmp_path / index_entry.file, "r+b") as file:
        file.seek(index_entry.offset + index_entry.length // 2)
        file.write(b"damage")
    assert sorted(
        row.page_id for row in small_archive.records("page_id != 5").collect()
    ) == [4, 6, 8]
    with pytest.raises(PythonException):
        small_archive.records().collect()
    with pytest.raises(FileExistsError):
        write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path))


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), new_file(
        tmp_path.as_uri(), "cut-short"
    ) as stream:
        stream.write(b"half a record")
        raise ZeroDivisionError
    assert list(tmp_path.iterdir()) == []


def test_coalesces_nearby_ranges_up_to_max_read_size():
    locations = [
        ("a", 0, 10),
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 500),
        ("b", 541, 10),
    ]
    assert coalesce_reads(locations, max_gap=5, max_read=100) == [
        RangeRead("a", 0, 25, 0, 3),
        RangeRead("a", 31, 41, 3, 4),
        RangeRead("a", 41, 541, 4, 5),
        RangeRead("b", 541, 551, 5, 6),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        write_archive(table(spark, [], PAGES_SCHEMA), str(tmp_path)).records().count()
        == 0
    )
