"""The command-line runner lists jobs and runs one."""

from clickstar.__main__ import main
from clickstar.jobs import JOBS


def test_list(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_job(spark, sf0001, capsys):
    main(["event_type_counts", sf0001, "--rows", "3"])
    assert "collection" in capsys.readouterr().out
