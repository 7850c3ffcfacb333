"""DuckDB reference SQL of the jobs whose results plain SQL can state, one file per job.

Each file reads the tables of a data folder registered as views under their names and returns the
job's columns. The tests compare each job with its file.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
