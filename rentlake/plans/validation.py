"""Validate listings, publishing valid rows and quarantining the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlake.functions.numbers import is_finite
from rentlake.functions.text import strip_text
from rentlake.schemas import LISTING_TYPES
from rentlake.sources.zones import Zone, collect_snapshots, write_zone


def require_listing_columns(listings: DataFrame) -> None:
    """Raise `ValueError` if a listing column is missing or has the wrong type."""
    actual_types = dict(listings.dtypes)
    errors = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'absent')}"
        for name, expected_type in LISTING_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("; ".join(errors))


def violated_rules() -> Column:
    """Return the comma-separated names of the rules a listing violates, or '' if it is valid."""
    price, fee, address, neighborhood = map(
        F.col, ["price", "condominium", "address", "neighborhood"]
    )
    violations = {
        "bad_price": price.isNull() | ~is_finite(price) | (price <= 0),
        "bad_condominium": ~is_finite(fee) | (fee < 0),
        "null_text": address.isNull() | neighborhood.isNull(),
        "untrimmed_text": (address != strip_text(address))
        | (neighborhood != strip_text(neighborhood)),
        "bad_area": F.col("area") <= 0,
        "bad_count": F.col("bathrooms").isNull()
        | (F.least("bedrooms", "bathrooms", "garage") < 0),
    }
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in violations.items())
    )


def validate_listings(
    listings: DataFrame, processed_root: str, quarantine_root: str
) -> DataFrame:
    """Overwrite the listings' snapshots in the processed zone with the valid rows, and return the invalid rows.

    Invalid rows are written with all their columns and `reasons` to the same snapshots in the quarantine zone.
    Other snapshots in both zones are left unchanged.
    """
    require_listing_columns(listings)
    flagged = listings.withColumn("reasons", violated_rules())
    is_valid = F.col("reasons") == ""
    snapshots = collect_snapshots(listings)
    quarantine = Zone(listings.sparkSession, quarantine_root, flagged.schema)
    quarantine.replace(flagged.filter(~is_valid), quarantine.stored(snapshots))
    write_zone(flagged.filter(is_valid).drop("reasons"), processed_root, snapshots)
    return quarantine.read_existing(snapshots)
