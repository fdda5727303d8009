"""Load the DuckDB reference SQL used to cross-check the Spark queries.

Each ``sql/<name>.sql`` in a package defines one relation in terms of the input tables and other
reference relations. The files are written for clarity rather than scale and share no logic with
the Spark code, so matching results are evidence that both implementations are correct.

In those files, ``{{name: argument; argument}}`` expands to one of the macros below.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

import marginloom

_PACKAGE_DIR = Path(marginloom.__file__).parent
_SQL_MACROS = {
    "date": """CASE WHEN regexp_matches({0}, '^0000-|^[0-9]+/[0-9]+/0000$|^[0-9]+-\\w+-0000$')
            THEN NULL
        WHEN regexp_matches({0}, '^\\d\\d\\d\\d-\\d\\d-\\d\\d')
            THEN try_strptime(left({0}, 10), '%Y-%m-%d')
        WHEN regexp_full_match({0}, '\\d\\d/\\d\\d/\\d\\d\\d\\d')
            THEN try_strptime({0}, '%m/%d/%Y')
        WHEN regexp_full_match({0}, '\\d\\d?-[A-Za-z]{{3}}-\\d\\d\\d\\d')
            THEN try_strptime({0}, '%d-%b-%Y')
        END::DATE""",
    "whole": "if(regexp_full_match({0}, ' *[+-]?\\d+ *'), try_cast({0} AS {1}), NULL)",
    "decimal": """if(regexp_full_match({0}, ' *[+-]?\\d+(\\.\\d+)? *'),
        try_cast(try_cast({0} AS DECIMAL(38,2)) AS DECIMAL({1},2)), NULL)""",
    "boolean": """CASE WHEN regexp_full_match({0}, ' *(true|t|yes|y|1) *', 'i') THEN true
        WHEN regexp_full_match({0}, ' *(false|f|no|n|0) *', 'i') THEN false END""",
    "code": "upper(trim(replace({0}, '.', ''), ' '))",
    # DuckDB divides decimals as doubles, so use integer arithmetic for exact rounding.
    "quotient": """(sign({0}) * sign({1})
        * ((2 * abs(({0}) * 1000000)::HUGEINT * (10 ** {2})::HUGEINT
            + abs(({1}) * 1000000)::HUGEINT) // nullif(2 * abs(({1}) * 1000000)::HUGEINT, 0))
        )::DECIMAL(30,0) * (10 ** -{2})::DECIMAL(5,{2})""",
    "ratio": "(({0})::DOUBLE / nullif({1}, 0)::DOUBLE)",
}
_MACRO_PATTERN = re.compile(r"\{\{(\w+):(.*?)\}\}", re.DOTALL)
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def list_relations() -> list[str]:
    """Return the sorted names of all reference relations."""
    return sorted(_load_definitions())


def get_relation_sql(name: str) -> str:
    """Return the SQL for one relation. The query assumes its dependencies already exist."""
    return _load_definitions()[name]


def resolve_dependencies(query: str) -> list[str]:
    """Return the reference relations a query transitively depends on, in topological order."""
    dependencies: dict[str, None] = {}
    for name in dict.fromkeys(_RELATION_PATTERN.findall(query)):
        if name in _load_definitions():
            dependencies.update(
                dict.fromkeys([*resolve_dependencies(get_relation_sql(name)), name])
            )
    return list(dependencies)


def build_standalone_query(query: str) -> str:
    """Prepend a query's dependencies as CTEs so that it requires only the input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{get_relation_sql(name)}\n)"
        for name in resolve_dependencies(query)
    ]
    ctes.append(f"answer AS (\n{query}\n)")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM answer"


def load(path: Path) -> str:
    """Read a SQL file and expand its macros."""

    def expand_macro(match: re.Match[str]) -> str:
        arguments = (argument.strip() for argument in match[2].split(";"))
        return f"({_SQL_MACROS[match[1]].format(*arguments)})"

    return _MACRO_PATTERN.sub(expand_macro, path.read_text(encoding="utf-8"))


@cache
def _load_definitions() -> dict[str, str]:
    return {path.stem: load(path) for path in _PACKAGE_DIR.glob("*/sql/*.sql")}
