"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file is the final SELECT of one job; the ``*_base.sql``
files hold shared common table expressions. ``reference_sql(name)`` assembles
one standalone statement over views named after the input tables.
"""

from __future__ import annotations

from importlib import resources

# Shared CTE files each query needs, in order.
_BASES: dict[str, list[str]] = {}
_STATEMENT = ["statement_base"]
_FEATURED = ["statement_base", "featured_base"]
_BUNDLE = ["statement_base", "featured_base", "bundle_base"]


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.endswith("_base.sql"))


def bases_for(name: str) -> list[str]:
    body = _read(name)
    if "-- needs: bundle" in body:
        return _BUNDLE
    if "-- needs: featured" in body:
        return _FEATURED
    return _STATEMENT


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def reference_sql(name: str) -> str:
    """Standalone DuckDB statement for job ``name``."""
    ctes = ",\n".join(_strip_comments(_read(b)).strip() for b in bases_for(name))
    final = _strip_comments(_read(name)).strip()
    if final.upper().startswith("WITH"):
        final = f"SELECT * FROM ({final})"
    return f"WITH {ctes}\n{final}"
