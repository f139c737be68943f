"""Path expressions for the dated layout used by single-node crawlers: `<root>/<site>/<day>/<site>-<day>.parquet`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.text import empty_to_null

DATED_LAYOUT = "%s/%s/%s/%s-%s.parquet"
_DATED_PATH = r"/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/\1-\2\.parquet\z"


def snapshot_path(root: str, website: Column | str, run_date: Column | str) -> Column:
    """Build the dated path of a website's snapshot."""
    date_str = F.date_format(run_date, "yyyy-MM-dd")
    return F.format_string(
        DATED_LAYOUT, F.lit(root), website, date_str, website, date_str
    )


def parse_snapshot_path(path: Column | str) -> Column:
    """Parse `(website, run_date)` from a dated path. Return null for other layouts or invalid dates."""
    website = F.regexp_extract(path, _DATED_PATH, 1)
    run_date = empty_to_null(F.regexp_extract(path, _DATED_PATH, 2)).try_cast("date")
    return F.when(
        F.year(run_date) >= 1,
        F.struct(website.alias("website"), run_date.alias("run_date")),
    )


def safe_join_path(root: str, relative_path: Column | str) -> Column:
    """Join `relative_path` to `root`. Return null if it has a '..' segment, to prevent path traversal."""
    parts = F.array_remove(F.split(relative_path, "/"), "")
    return F.when(
        ~F.array_contains(parts, ".."), F.concat_ws("/", F.lit(root.rstrip("/")), parts)
    )
