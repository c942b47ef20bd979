"""Reference SQL of query results, for checking the Spark jobs against another engine.

Each ``sql/<name>.sql`` states one result in plain SQL (DuckDB dialect) over
the input tables, independently of the Spark plan.  ``{{other}}`` inside a
statement is replaced by the statement ``other`` as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str:
    text = resources.files("stagewise.plans").joinpath("sql", f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: reference_sql(m.group(1)), text).strip().rstrip(";")
