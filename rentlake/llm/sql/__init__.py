"""What some corpus queries compute, stated plainly in DuckDB's SQL for small data. Tests compare the two."""

from importlib.resources import files

EQUAL_TEXT_GROUPS = (
    files(__package__).joinpath("equal_text_groups.sql").read_text(encoding="utf-8")
)
BENCHMARK_OVERLAP = (
    files(__package__).joinpath("benchmark_overlap.sql").read_text(encoding="utf-8")
)
