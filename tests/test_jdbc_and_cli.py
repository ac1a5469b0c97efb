"""JDBC range options and the command line."""

import pytest

from wareflow.__main__ import main
from wareflow.sources.jdbc import range_options


def test_range_options_cover_every_key():
    opts = range_options("orders", "orderNumber", 10, 1000, 4)
    assert opts["partitionColumn"] == "orderNumber" and opts["numPartitions"] == "4"
    assert int(opts["lowerBound"]) <= 10 and int(opts["upperBound"]) > 1000
    swapped = range_options("orders", "orderNumber", 1000, 10, 4)
    assert int(swapped["lowerBound"]) <= 10 and int(swapped["upperBound"]) > 1000
    with pytest.raises(ValueError):
        range_options("orders", "orderNumber", 1, 2, 0)


def test_command_line_runs_a_job(spark, small, capsys):
    assert main(["job", "dq_null_keys", "--inputs", small]) == 0
    out = capsys.readouterr().out
    assert "order_lines" in out and "null_key_rows" in out


def test_command_line_refresh(spark, small, scratch, capsys):
    assert main(["refresh", "--inputs", small, "--root", scratch]) == 0
    assert "key repeated" in capsys.readouterr().out
