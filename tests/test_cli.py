"""Tests for the command-line interface."""

from datetime import datetime
from pathlib import Path

import pytest

from shoalbook import cli


def test_options_are_derived_from_job_signature():
    parse = cli.build_parser().parse_args
    assert parse(["resume_series_import", "in", "--no-verify"]).verify is False
    assert (
        parse(["export_wide_matrix", "in", "out", "--monitoring", "1"]).monitoring == 1
    )
    release_args = parse(["catch_release_as_of", "in", "--moment", "2024-03-01"])
    assert release_args.moment == datetime(2024, 3, 1)
    assert parse(
        ["load_named_deliveries", "in", "--file-names", "a", "b"]
    ).file_names == ["a", "b"]
    with pytest.raises(SystemExit):
        parse(["land_deliveries", "in"])


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
