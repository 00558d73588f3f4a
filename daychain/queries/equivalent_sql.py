"""DuckDB SQL equivalents of the queries, used to validate results on small datasets."""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_INCLUDE = re.compile(r"@(\w+)(?:\(([^)]*)\))?")


def equivalent_sql(name: str, sql_dir: Path = SQL_FOLDER) -> str:
    """Load the statement in ``<name>.sql``, which queries views named after the standard tables.

    ``@step(a, b)`` expands to the CTEs in ``shared/step.sql``, with the placeholders ``$1`` and
    ``$2`` replaced by ``a`` and ``b``.
    """
    return _INCLUDE.sub(
        _expand_include, (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    )


def _expand_include(include: re.Match) -> str:
    name, raw_args = include.groups()
    args = raw_args.split(", ") if raw_args else []
    template = equivalent_sql(name, SQL_FOLDER / "shared").rstrip()
    return re.sub(
        r"\$(\d)", lambda placeholder: args[int(placeholder[1]) - 1], template
    )
