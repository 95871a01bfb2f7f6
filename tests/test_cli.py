"""The command line lists every job and refuses unknown ones."""

from __future__ import annotations

import pytest

from cartcast import __main__ as cli
from cartcast import queries


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == cli.job_names()
    assert {"forecast", "backtest", "training_set", "feature_profile"} <= set(listed)
    assert all(callable(getattr(queries, name)) for name in listed)


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "--data", "/nowhere"])
