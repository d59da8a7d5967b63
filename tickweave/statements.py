"""Reference SQL implementations of the queries, in the DuckDB dialect.

They are stored in ``sql`` directories next to the code and used by tests to cross-check results, not to run at scale.
A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_statement(name: str) -> str:
    """Load the named statement and expand its placeholders. It expects views named after the input tables."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
