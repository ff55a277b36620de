"""Reference SQL (DuckDB dialect) stating what the table jobs return.

Each query ``name`` has ``sql/<name>.sql``; it may use the shared common
table expressions below, which rebuild the chain from delivered bars to
labelled weeks. The statements read tables registered as views under their
own names (``price_bars``, ``measurements``, ...). They are an independent
statement of the results, used by the test suite to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Shared steps in dependency order.
COMMON = (
    "validated",
    "current_bars",
    "daily",
    "weekly",
    "labelled",
    "compat_curve",
    "weekly_curve",
    "hold_curve",
    "standardized",
    "knn3_test",
)


def _read(name: str) -> str:
    return resources.files("tideline.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("tideline.plans").joinpath("sql")
    names = sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
    return [n for n in names if n not in COMMON]


def reference_sql(name: str) -> str:
    """Full statement for query ``name``: the shared steps as CTEs, then its own SELECT."""
    ctes = []
    for step in COMMON:
        try:
            body = _read(step)
        except FileNotFoundError:
            continue
        ctes.append(f"{step} AS (\n{body.strip()}\n)")
    body = "\n".join(line for line in _read(name).strip().splitlines() if not line.startswith("--")).strip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].strip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
