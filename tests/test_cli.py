"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from meterflow.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "daily_trip_summary:" in out and "refresh_all_marts:" in out
    assert len(available_jobs()) >= 60


def test_writes_result_and_refuses_existing_folder(spark, sf0001):
    target = os.path.join(tempfile.mkdtemp(prefix="cli-"), "counts")
    main(["row_count", sf0001, "--output", target])
    assert spark.read.parquet(target).collect()[0].total_rows > 0
    with pytest.raises(SystemExit):
        main(["row_count", sf0001, "--output", target])
