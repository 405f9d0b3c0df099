"""Tests for the command-line interface."""

import pytest

from entloom import cli
from tests.support import rows_of


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_lists_all_jobs_when_called_without_arguments(capsys):
    cli.main([])
    assert set(cli.jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_saves_result(spark, odd_data, tmp_path):
    cli.main(
        [
            "top_versatile",
            odd_data,
            "--k",
            "2",
            "--save-result",
            str(tmp_path / "result"),
        ]
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "result")), "position") == [
        (1,),
        (2,),
    ]


def test_failed_quality_gate_exits_nonzero(odd_data, capsys):
    cli.main(["quality_report", odd_data])
    assert "six_stats" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="1"):
        cli.main(["quality_report", odd_data, "--gate"])
    assert "Failed checks: creature_id_not_null (2)" in capsys.readouterr().err
