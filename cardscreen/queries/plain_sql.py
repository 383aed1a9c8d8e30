"""DuckDB SQL reference implementations of the queries, for validating them on small inputs.

Each file in ``sql/`` is one SELECT over the raw inputs and the results of other files, which it
references as tables. It may use the macros below, and ``$like(name, table=other, ...)`` to inline
another file's SELECT with different tables or constants.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

# Order matters: a macro must come before any macros that its template uses.
_SQL_MACROS = {
    "speed": "CASE WHEN coalesce($km({0}, {1}), 0) = 0 THEN 0::DOUBLE"
    " WHEN {0}.transaction_dt = {1}.transaction_dt THEN 'infinity'::DOUBLE"
    " ELSE $km({0}, {1}) / abs(epoch({1}.transaction_dt) - epoch({0}.transaction_dt)) END",
    "km": "CASE WHEN {0}.lat IS NULL OR {1}.lat IS NULL THEN NULL"
    " WHEN {0}.lat = {1}.lat AND {0}.lon = {1}.lon THEN 0::DOUBLE"
    " ELSE 111.18957696 * degrees(acos(greatest(-1, least(1,"
    " sin(radians({0}.lat)) * sin(radians({1}.lat))"
    " + cos(radians({0}.lat)) * cos(radians({1}.lat)) * cos(radians({0}.lon - {1}.lon)))))) END",
    "time": r"CASE WHEN regexp_matches({0}, '^0000-|-0000 ') THEN NULL"
    r" WHEN regexp_full_match({0}, '\d\d?-\d\d?-\d\d\d\d \d\d?:\d\d?:\d\d?')"
    r" THEN try_strptime({0}, '%d-%m-%Y %H:%M:%S')"
    r" WHEN regexp_full_match({0}, '\d\d\d\d-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')"
    r" THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END",
    "decimal": r"CASE WHEN regexp_full_match({0}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    r" AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END",
}


def has_plain_sql(name: str) -> bool:
    """Return whether a query has a SQL reference implementation."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_plain_sql(name: str) -> str:
    """Build a single statement that computes a query's result from views of the raw inputs."""
    return with_dependency_ctes(f"SELECT * FROM {name}")


def with_dependency_ctes(select_sql: str) -> str:
    """Expand the macros in a SELECT and prepend its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, cte_sql: str) -> None:
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", cte_sql):
            if table not in ctes and has_plain_sql(table):
                add_cte(table, _load_select(table))
        ctes[cte_name] = cte_sql

    add_cte("result", _expand_macros(select_sql))
    definitions = [
        f"{cte_name} AS MATERIALIZED (\n{cte_sql})"
        for cte_name, cte_sql in ctes.items()
    ]
    return "WITH " + ",\n".join(definitions) + "\nSELECT * FROM result"


def _load_select(name: str) -> str:
    return _expand_macros((_SQL_DIR / f"{name}.sql").read_text())


def _expand_macros(sql: str) -> str:
    sql = re.sub(r"\$like\(([^()]*)\)", _substitute_tables, sql)
    for macro, template in _SQL_MACROS.items():
        pattern = rf"\${macro}\(([^()]*)\)"
        sql = re.sub(
            pattern, lambda match: template.format(*_parse_macro_arguments(match)), sql
        )
    return sql


def _substitute_tables(match: re.Match) -> str:
    name, *replacements = _parse_macro_arguments(match)
    select_sql = _load_select(name)
    for old, new in (replacement.split("=") for replacement in replacements):
        select_sql = re.sub(rf"\b{old}\b", new, select_sql)
    return select_sql


def _parse_macro_arguments(match: re.Match) -> list[str]:
    return [argument.strip() for argument in match[1].split(",")]
