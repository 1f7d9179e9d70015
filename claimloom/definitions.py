"""Reference SQL definitions of job results.

A job whose result can be specified exactly has a `.sql` file beside its code, written for DuckDB over
the source tables. These queries favour clarity over scalability, and the tests compare each job's
output against them. `${name}` in a definition expands to another definition as a subquery.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def definition_files() -> dict[str, Path]:
    """Return the path of every SQL definition in the package, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def get_definition_sql(name: str) -> str:
    """Return the definition `name` as a self-contained SELECT statement, with references inlined."""
    template = Template(definition_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {ref: f"(\n{get_definition_sql(ref)})" for ref in template.get_identifiers()}
    )
