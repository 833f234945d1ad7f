import pyarrow.parquet as pq
import pytest

from hearthmap.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(JOBS) == 10 and all(name in help_text for name in JOBS)


def test_job_accepts_options_and_writes_report(spark, folders, tmp_path):
    main(
        [
            "warc_round_trip",
            folders["sf0.001"],
            str(tmp_path / "report"),
            "--target",
            str(tmp_path / "archive"),
        ]
    )
    assert (
        pq.read_table(tmp_path / "report").num_rows
        == pq.read_table(tmp_path / "archive" / "index").num_rows
        > 0
    )
