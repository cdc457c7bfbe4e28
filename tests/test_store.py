"""Jobs that store their output: each runs twice into a fresh folder and is read back."""

from __future__ import annotations

import glob
import json
import tempfile

import pytest

from sensorlake.functions.time import report_bounds


@pytest.fixture
def target():
    return tempfile.mkdtemp(prefix="store-")


def _lines(path):
    return [line for f in sorted(glob.glob(f"{path}/part-*")) for line in open(f).read().splitlines()]


def test_report_refuses_an_end_before_the_start(spark):
    assert report_bounds(spark, "03-06-2025 08:30", "09-06-2025") == ("2025-06-03 06:30:00", "2025-06-09 21:59:59")
    assert report_bounds(spark, "", " ") == (None, None)
    for start, end in (("04-06-2025", "03-06-2025"), ("2025-06-04", "")):
        with pytest.raises(ValueError):
            report_bounds(spark, start, end)
