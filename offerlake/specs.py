"""Reference SQL that specifies each query's expected result, in the DuckDB dialect.

Each spec lives in the `sql` directory of its query's package and ignores scalability, so it serves as a
readable definition and an independent check. `{{name}}` includes another spec as a subquery.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def spec_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def spec_sql(name: str) -> str:
    """Return the SQL of the named spec with its includes expanded recursively."""
    template = spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{spec_sql(match[1])})", template)
