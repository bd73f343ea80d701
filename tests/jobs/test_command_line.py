"""Tests for the command-line interface."""

import pytest

from sparkfit.__main__ import main
from sparkfit.plans.catalog import discover_jobs


def test_list_prints_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_rejects_unknown_argument(capsys):
    with pytest.raises(SystemExit):
        main(["run", "clip_iqr", "anywhere", "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err


def test_run_writes_result_and_side_outputs(spark, data_dir, folder):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    main(
        [
            "run",
            "select_by_correlation",
            data_dir,
            "--output",
            folder.path,
            "--set",
            "keep=2",
        ]
    )
    assert spark.read.parquet((folder / "result").path).filter("selected").count() == 2
    assert folder.has("reduced/_SUCCESS")
    assert spark.conf.get("spark.sql.session.timeZone") == time_zone
