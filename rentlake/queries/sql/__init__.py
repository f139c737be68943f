"""What the queries compute, stated as plainly as possible in DuckDB's SQL. Tests compare the two.

The statements read the input tables by name and are meant for small data only.
"""

import re
from importlib.resources import files


def load_equivalent_sql(name: str) -> str:
    """The statement in `<name>.sql`, with each `@other` replaced by that file's statement as a subquery."""
    statement = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"@(\w+)", lambda match: f"(\n{load_equivalent_sql(match[1])})", statement
    )
