"""Tests for the command-line interface."""

import pytest

from starwright import cli
from starwright.catalog import JOBS
from starwright.plans.sales_star import DIM_CATEGORY


@pytest.fixture
def discarded(spark, monkeypatch):
    """Stub ``discard_scratch`` and record its calls, since other tests still use the session's scratch tables."""
    sessions = []
    monkeypatch.setattr(cli, "discard_scratch", sessions.append)
    return sessions


def test_every_job_is_listed_with_its_description(capsys):
    cli.main(["list"])
    descriptions_by_job = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions_by_job) == list(JOBS)
    assert all(
        description.endswith(".") for description in descriptions_by_job.values()
    )


@pytest.mark.parametrize(
    ("job", "written"),
    [("missing_row_rate", set()), ("repair_chronology", {"audit_log"})],
)
def test_job_saves_and_prints_its_result(
    spark, odd, tmp_path, capsys, discarded, job, written
):
    cli.main(["run", job, odd, str(tmp_path), "--show", "2"])
    assert {path.name for path in tmp_path.glob("[a-z]*")} == {"result", *written}
    assert "only showing top 2 rows" in capsys.readouterr().out
    assert discarded == [spark]


def test_thresholds_can_be_passed_as_options(spark, odd, tmp_path, discarded):
    cli.main(
        [
            "run",
            "scorecard_orders",
            odd,
            str(tmp_path),
            "--first-year",
            "1",
            "--last-year",
            "9999",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result")
        .filter("dimension = 'Timeliness'")
        .first()
        .issues
        == 0
    )


def test_unknown_job_is_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "nothing", "in", "out"])
    assert "invalid choice" in capsys.readouterr().err
