"""Tests for the command-line interface."""

from datetime import date

import pytest

from screenlens import cli
from screenlens.plans.catalog_sql import TITLE_CATALOG_SQL
from tests.support.compare import assert_same_rows, read_csv_files


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)


def test_job_writes_output_files_and_result(spark, built, tmp_path):
    cli.main(["title_catalog", "--data", built.folder, "--output", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        built.query(TITLE_CATALOG_SQL).to_pylist(),
    )
    assert read_csv_files(tmp_path / "titles")


def test_job_reads_csv_and_text_inputs(spark, tmp_path):
    # Synthetic input files.
    header = "url,movieName,review_title,review_text,review_author,review_date"
    (tmp_path / "reviews.csv").write_text(
        f"{header}\nu,t,None,good,a,2020-01-01\nu,t,Good,not good,a,2020-01-02\n"
    )
    (tmp_path / "lexicon.txt").write_text("good\t1.9\n")
    cli.main(
        ["review_sentiment", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out/result").collect() == [
        (1, "u", "t", "Good", "not good", "a", date(2020, 1, 2), "positive", "negative")
    ]


def test_previews_result_when_output_is_omitted(built, capsys):
    cli.main(["head_rows", "--data", built.folder])
    assert "critic_score" in capsys.readouterr().out


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(f"  {name} " in help_text for name in cli.jobs())
