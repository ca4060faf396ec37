"""String normalization for codes and place names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WHITE_SPACE = "".join(filter(str.isascii, WHITE_SPACE))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace.

    Spark scans the full set of trim characters at both ends of every string, so ASCII strings use a smaller set.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.btrim(text, F.when(is_ascii, _ASCII_WHITE_SPACE).otherwise(WHITE_SPACE))


def normalize_code(code: Column | str) -> Column:
    """Normalize an airline or airport code to the warehouse format: trimmed and uppercase."""
    return F.upper(strip(code))


def stored_length(text: Column | str) -> Column:
    """Return the length under SQL ``varchar`` semantics: in characters, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def initial(text: Column | str) -> Column:
    """Return the first character, or an empty string if there is none. Serves as an order-preserving bucket key."""
    return F.coalesce(F.substring(text, 1, 1), F.lit(""))


def city_name(place: Column | str) -> Column:
    """Extract the city from a ``City, ST`` label."""
    return strip(F.substring_index(place, ",", 1))


def state_code(iso_region: Column | str) -> Column:
    """Extract the state (``US-CA`` -> ``CA``) or territory (``PR-U-A`` -> ``PR``) code from an ISO region."""
    parts = F.split(iso_region, "-")
    country = F.get(parts, 0)
    return F.when(country == "US", F.get(parts, 1)).otherwise(country)


def strip_us_prefix(iso_region: Column | str) -> Column:
    """Remove ``US-`` from an ISO region, leaving territory regions unchanged."""
    return F.replace(iso_region, F.lit("US-"), F.lit(""))
