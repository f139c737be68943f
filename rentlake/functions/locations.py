"""Parse free-text addresses ('street, number') and locations ('district, city') into components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlake.functions.text import strip_text

# Street type abbreviations and their expansions, in case- and accent-folded form.
STREET_TYPES = {"r.": "rua", "av.": "avenida", "tv.": "travessa"}


def extract_city(neighborhood: Column | str = "neighborhood") -> Column:
    """Return the text after the last comma, the whole text if there is no comma, or '' for null input."""
    return F.coalesce(strip_text(F.substring_index(neighborhood, ",", -1)), F.lit(""))


def extract_district(neighborhood: Column | str = "neighborhood") -> Column:
    """Return the text before the first comma, or null if there is no comma."""
    return F.when(
        F.contains(neighborhood, F.lit(",")),
        strip_text(F.substring_index(neighborhood, ",", 1)),
    )


def extract_street(folded_address: Column | str) -> Column:
    """Return the text before the first comma, expanding street type abbreviations. Expects `fold_text` output."""
    street = F.substring_index(folded_address, ",", 1)
    for abbreviation, expansion in STREET_TYPES.items():
        street = F.regexp_replace(street, rf"^\Q{abbreviation}\E ", f"{expansion} ")
    return strip_text(street)


def house_number(address: Column | str) -> Column:
    """Return the first digit sequence after the first comma, or '' if there is none."""
    return F.regexp_extract(address, r"^[^,]*,[^0-9]*([0-9]+)", 1)
