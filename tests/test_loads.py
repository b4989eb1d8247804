"""Tests for CSV loads: atomicity, retries and failed deliveries."""

from dataclasses import replace
from datetime import date

import pytest

from spendwatch import cli
from spendwatch.plans.deliveries import refresh_star
from spendwatch.schema import SPIKE_REPORT
from spendwatch.streaming.ingest import start_ingest

JULY_1, JULY_2, JULY_3 = (date(2026, 7, day) for day in (1, 2, 3))


def make_spike_charges(customer_id):
    """Return CSV lines for two approved charges; the second, ``<customer_id>2``, is a spike."""
    return [
        f"{customer_id}1,{customer_id},2026-07-01 08:00:00,10,nacional,aprobada",
        f"{customer_id}2,{customer_id},2026-07-01 09:00:00,70,nacional,aprobada",
    ]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_cli_runs_sql_against_requested_version(spark, store, capsys):
    for num_rows in (111, 222):
        store.publish("numbers", spark.range(num_rows))
    assert (
        cli.main(
            ["sql", str(store.root), "SELECT count(*) FROM numbers", "--version", "1"]
        )
        == 0
    )
    assert "111" in capsys.readouterr().out


def test_cli_fails_when_input_is_missing(inbox, store):
    assert cli.main(["run", str(inbox / "absent.csv"), str(store.root)]) == 1
    assert store.latest_version() == 0


def test_cli_lists_and_runs_named_jobs(spark, small_dir, capsys):
    assert cli.main(["list"]) == 0
    assert "spike_report: Stored approvals" in capsys.readouterr().out
    assert cli.main(["query", "fk_violations", small_dir]) == 0
    assert "fk_column" in capsys.readouterr().out
