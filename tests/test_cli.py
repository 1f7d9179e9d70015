"""Test running jobs from the command line."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from claimloom.cli import build_parser, main, parse_location
from claimloom.jobs import JOBS
from claimloom.sources.database import JdbcStore
from claimloom.sources.stores import CatalogStore, FolderStore, JsonStore
from tests.support import assert_matches_definition


def test_cli_options_map_to_job_kwargs(spark, awkward_source, target, capsys):
    options = ["--fields", "doc_id", "--no-header", "--limit", "0", "--page-size", "4"]
    main(["beneficiaries_csv_extract", awkward_source, target, *options])
    (part_file,) = Path(target, "beneficiaries_csv").glob("part-*")
    keys = part_file.read_text(encoding="utf-8").splitlines()
    stdout = capsys.readouterr().out
    assert 0 < len(keys) <= 4 and all(key in stdout for key in keys)


def test_saves_result_to_catalog(spark, awkward_source):
    main(
        [
            "provider_payment_rates",
            awkward_source,
            "--save-in",
            "catalog:default",
            "--show",
            "0",
        ]
    )
    assert_matches_definition(
        spark.table("provider_payment_rates"), awkward_source, "provider_payment_rates"
    )


def test_write_job_requires_target(awkward_source):
    with pytest.raises(SystemExit):
        main(["claims_full_refresh", awkward_source])


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_parse_location_selects_store_by_prefix(spark, tmp_path):
    options_path = tmp_path / "options.json"
    # Dummy JDBC URL for this test.
    options_path.write_text(
        json.dumps({"url": "jdbc:postgresql://database.invalid/claims"})
    )
    locations = [
        "hdfs:///claims",
        "json:hdfs:///exports",
        "catalog:claims",
        f"database:{options_path}",
    ]
    assert [type(parse_location(spark, location)) for location in locations] == [
        FolderStore,
        JsonStore,
        CatalogStore,
        JdbcStore,
    ]
