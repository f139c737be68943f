"""Parser for CSV exports stored as text, one whole file per row.

Spark's CSV reader provides neither record numbers nor error reasons, so the text is parsed with regexes instead.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.text import empty_to_null
from rentlake.operators.sizing import repartition_small_scan
from rentlake.schemas import LISTING_COLUMNS, LISTING_TYPES

# A record ends at the first unquoted line break, and a field at the first unquoted comma. An unterminated quote
# consumes the rest of its line, which causes the record to be quarantined.
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
_RECORD_PATTERN = rf"(?:(?<![^,\n]){_QUOTED_PATTERN}|[^,\r\n]++|,|\r(?!\n))++"
_FIELD_PATTERN = rf'(?s)((?:{_QUOTED_PATTERN}|".*(?=,))?+[^,]*+),'

# Accepted format for each numeric type; only the capture group is cast.
_NUMBER_PATTERNS = {
    "double": r"^(-?[0-9]+(?:\.[0-9]+)?)\z",
    "bigint": r"^(-?[0-9]+)(?:\.0+)?\z",
}


def read_csv_texts(files: DataFrame) -> DataFrame:
    """Return one row per non-header record, with a 1-based `record_no`, the raw `record` and the listing columns.

    Malformed records have null listing columns and a `reason` of 'field_count' or 'bad_number'.
    """
    all_records = F.regexp_extract_all("csv_text", F.lit(_RECORD_PATTERN), 0)
    records = repartition_small_scan(files).select(
        "file_path", F.posexplode(all_records).alias("record_no", "record")
    )
    fields = F.regexp_extract_all(
        F.concat("record", F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    tokenized_df = records.filter(F.col("record_no") > 0).withColumn("fields", fields)
    unquoted_df = tokenized_df.withColumns(
        {
            f"{name}_field": _unquote(F.get("fields", position))
            for position, name in enumerate(LISTING_COLUMNS)
        }
    )
    typed_df = unquoted_df.withColumns(
        {
            name: _cast_field(F.col(f"{name}_field"), type_name)
            for name, type_name in LISTING_TYPES.items()
        }
    )
    cast_failed = reduce(
        operator.or_,
        (
            F.col(f"{name}_field").isNotNull() & F.col(name).isNull()
            for name in LISTING_COLUMNS
        ),
    )
    reason = F.when(F.size("fields") != len(LISTING_COLUMNS), "field_count").when(
        cast_failed, "bad_number"
    )
    return typed_df.withColumn("reason", reason).select(
        "file_path",
        F.col("record_no").cast("bigint"),
        "record",
        "reason",
        *(
            F.when(F.col("reason").isNull(), F.col(name)).alias(name)
            for name in LISTING_COLUMNS
        ),
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.like('"%"'), unescaped).otherwise(field))


def _cast_field(text: Column, type_name: str) -> Column:
    if type_name not in _NUMBER_PATTERNS:
        return text
    return empty_to_null(
        F.regexp_extract(text, _NUMBER_PATTERNS[type_name], 1)
    ).try_cast(type_name)
