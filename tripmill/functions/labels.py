"""Labels and codes for vendors, locations and for-hire bases."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    substr,
    translate,
    trim,
    when,
)

from tripmill.functions import ColumnOrName, as_column

# Company names by meter vendor id.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Default report labels for locations with no name in the zone lookup.
UNKNOWN_ZONE = "Unknown Zone"
UNKNOWN_BOROUGH = "Unknown Borough"


def fill_label(label: ColumnOrName, default: str) -> Column:
    """Replace null labels with `default`."""
    return coalesce(label, lit(default))


def vendor_name(vendor_id: ColumnOrName) -> Column:
    """Map a vendor id to its company name; null for an unlisted id."""
    vendor_id = as_column(vendor_id)
    return coalesce(
        *(when(vendor_id == code, name) for code, name in VENDOR_NAMES.items())
    )


def normalize_base_number(base: ColumnOrName) -> Column:
    """Trim a base number and uppercase its ASCII letters; null if empty."""
    normalized = translate(trim(base), string.ascii_lowercase, string.ascii_uppercase)
    return when(trim(base) != "", normalized)


def encode_base_id(base: ColumnOrName) -> Column:
    """Encode a base number as hex, prefixed with `s/` if divisible by 7 and `e/` otherwise.

    The first character, the base's letter, is dropped. Returns null if the rest is not numeric.
    """
    digits = trim(substr(base, lit(2)))
    number = digits.try_cast("bigint")
    prefix = when(number % 7 == 0, "s").otherwise("e")
    return when(
        digits.rlike(r"\A[0-9]{1,18}\z"), format_string("%s/%03x", prefix, number)
    )
