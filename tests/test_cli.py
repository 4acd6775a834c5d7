"""Tests for the CLI and its configuration files."""

import shutil
from datetime import date, time, timedelta
from pathlib import Path

import pytest
from tillcast import CohortRule, ItemGroups, Schedule, Settings, Shift
from tillcast.cli import main
from tillcast.config import read_settings, read_sources
from tillcast.plans.catalogue import QUERIES


def test_reads_settings_from_toml(tmp_path):
    config_path = tmp_path / "chain.toml"
    config_path.write_text("""
        base_date = 2020-01-06
        cohort_rule = "calendar"
        people_modes = [3]
        item_groups = {food = 1}
        lunch = {start = 10:00:00, end = 15:00:00}
        refreshes = {first = 10:00:00, last = 22:00:00, seconds = 300}
    """)
    assert read_settings(config_path) == Settings(
        base_date=date(2020, 1, 6),
        cohort_rule=CohortRule.CALENDAR,
        people_modes=(3,),
        item_groups=ItemGroups(food=1),
        lunch=Shift("lunch", time(10), time(15)),
        refreshes=Schedule(time(10), time(22), timedelta(minutes=5)),
    )


def test_database_password_is_read_from_env_and_hidden_in_repr(tmp_path, monkeypatch):
    # The JDBC URL and password are dummy test values.
    monkeypatch.setenv("TILL_PASSWORD", "made-up")
    config_path = tmp_path / "tills.toml"
    config_path.write_text(
        '[harbour]\nurl = "jdbc:example://till"\nstore_id = 7\noptions = {password = "$TILL_PASSWORD"}'
    )
    (database,) = read_sources(config_path)
    assert (database.name, database.store_id, database.options) == (
        "harbour",
        7,
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)


def test_refresh_publishes_and_its_log_can_be_exported(spark, store_dir, out):
    assert main(["refresh", store_dir, out, "--at", "2017-03-08T12:30:59"]) == 0
    assert main(["refresh", f"{store_dir}/missing", out]) == 1
    assert main(["export-sheets", f"{out}/occupancy", f"{out}/sheets"]) == 0
    assert main(["export-text", f"{out}/occupancy", f"{out}/text", "2017-03-08"]) == 0
    exported = [
        file.read_text()
        for subdir in ("sheets", "text")
        for file in Path(out, subdir).rglob("[!.]*.csv")
    ]
    assert exported == ["minute,170308\n12:30,3\n", "08/03/2017\t12:30:59\t3\n"]


def test_refresh_rejects_future_timestamp(store_dir, out):
    with pytest.raises(SystemExit, match="in the future"):
        main(["refresh", store_dir, out, "--at", "2917-03-08T12:30:59"])
    assert not Path(out).exists()


def test_queries_can_be_listed_and_run(spark, store_dir, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert main(["query", "discounts_since_base", store_dir]) == 0
    assert "31.0000" in capsys.readouterr().out
