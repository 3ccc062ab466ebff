"""Load the DuckDB SQL kept beside each job, which states what the job returns (used by tests)."""

from __future__ import annotations

from importlib import resources


def expected_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` inside ``package`` (e.g. ``quarry.plans.orders``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def expected_names(package: str) -> list[str]:
    """Names of all SQL files in ``package``."""
    return sorted(
        p.name[:-4] for p in resources.files(package).iterdir() if p.name.endswith(".sql")
    )
