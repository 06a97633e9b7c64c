"""Reference SQL that specifies the expected result of each query, in DuckDB's dialect.

Each statement is stored in a `.sql` file next to the code it specifies, and the tests compare the two. A statement
declares its dependencies in a comment line of the form `-- uses: first, second`. An entry `model over load` defines
the table `model_over_load`: the model evaluated against the load's result instead of the raw table.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_RAW_COLUMNS = "rate_date, base_currency, target_currency, exchange_rate, loaded_at"


def build_spec_sql(name: str) -> str:
    """Build a single query over the input tables for the named statement, with its dependencies as CTEs."""
    statements: dict[str, str] = {}
    _collect_statements(name, statements)
    ctes = ",\n".join(
        f"{cte_name.replace(' ', '_')} AS (\n{sql})"
        for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}\n"


def _collect_statements(name: str, statements: dict[str, str]) -> None:
    if name in statements:
        return
    model, _, load = name.partition(" over ")
    if load:
        _collect_statements(load, statements)
        sql = f"WITH raw_fx_rates AS (SELECT {_RAW_COLUMNS} FROM {load})\nSELECT * FROM ({build_spec_sql(model)})\n"
    else:
        (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
        sql = path.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(","):
                _collect_statements(dependency.strip(), statements)
    statements[name] = sql
