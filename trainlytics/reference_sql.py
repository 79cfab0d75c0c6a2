"""Plain-SQL statements of what the jobs compute, for checking them.

Each job that can be stated in SQL has a ``<job name>.sql`` file beside the
module that implements it. The statement is DuckDB SQL over the raw tables
(registered as views under their own names) and may use the shared clean-layer
definitions in ``operators/clean_layer.sql``. :func:`reference_sql` returns the
complete statement.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("trainlytics.operators", "trainlytics.plans", "trainlytics.streaming")
_PRELUDE = ("trainlytics.operators", "clean_layer.sql")


def _read(package: str, name: str) -> str | None:
    res = resources.files(package).joinpath(name)
    return res.read_text(encoding="utf-8") if res.is_file() else None


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def names() -> list[str]:
    """Every job with a reference statement."""
    out = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql") and entry.name != _PRELUDE[1]:
                out.append(entry.name[: -len(".sql")])
    return sorted(out)


def reference_sql(name: str) -> str | None:
    """The full DuckDB statement for job ``name``, or None when it has none."""
    for package in _PACKAGES:
        body = _read(package, f"{name}.sql")
        if body is not None:
            prelude = _strip_comments(_read(*_PRELUDE))
            return f"WITH {prelude}\nSELECT * FROM (\n{_strip_comments(body)}\n) AS result"
    return None
