"""The daily jobs: staging reruns replace outputs, the warehouse build reports eleven tables, failures name the step."""

import datetime as dt
import tempfile

import pytest

from reviewhouse.plans.logs import parse_review_logs
from reviewhouse.plans.reviews import classify_reviews

from .conftest import scale_dir


def counts(report):
    return {r["table_name"]: r["row_count"] for r in report.collect()}


def test_command_line_stage_sources(spark, capsys):
    from reviewhouse.__main__ import main

    staging = tempfile.mkdtemp(prefix="cli-staging-")
    assert main(["stage-sources", "--source", scale_dir("sf0.001"), "--staging", staging,
                 "--as-of", "2024-01-01T00:00:00"]) == 0
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"reviews", "logs", "user_purchase"}
