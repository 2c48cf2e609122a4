"""Parse comma-separated free-text addresses into the payment history address struct."""

from pyspark.sql import Column
from pyspark.sql.functions import left, length, lit, substring_index, when

from orderloom.functions.structs import make_struct
from orderloom.functions.text import BLANK, after, get_split_part
from orderloom.schemas import ADDRESS_FIELDS

THREE_PART = "three_part"
TWO_PART = "two_part"
UNRECOGNISED = "unrecognised"
BAD = "bad"

# Length of the prefix that the history tables store as the zip code of a two-part address.
FALLBACK_ZIP_LENGTH = 7


def classify_address(address: Column) -> Column:
    """Classify an address by format to select its parsing rule.

    * ``three_part``: "number street, city, ST zip".
    * ``two_part``: one comma, with a space somewhere before it.
    * ``bad``: null, or three parts with a required space delimiter missing.
    * ``unrecognised``: anything else. The order is accepted with null address fields.
    """
    return (
        when(_has_parts(address, least_spaces=(1, 0, 2)), THREE_PART)
        .when(_has_parts(address, least_spaces=(1, 0)), TWO_PART)
        .when(address.isNull() | _has_parts(address, least_spaces=(0, 0, 0)), BAD)
        .otherwise(UNRECOGNISED)
    )


def parse_address_fields(address: Column, address_format: Column) -> Column:
    """Parse an address into a five-field struct, all null unless it is three-part or two-part.

    The two-part rule populates the columns, but rarely with the correct values. It is kept for
    consistency with historical rows; ``models.addresses`` recovers the actual fields.
    """
    street = get_split_part(address, ",", 1)
    region = substring_index(address, ",", -1)
    three_part = make_struct(
        order_building_no=get_split_part(street, " ", 1),
        order_street_name=after(street, " ", 1),
        order_city=get_split_part(address, ",", 2),
        order_state_code=get_split_part(region, " ", 2),
        order_zip_code=after(region, " ", 2),
    )
    two_part = make_struct(
        order_building_no=lit(BLANK),
        order_street_name=get_split_part(street, " ", 1),
        order_city=lit(BLANK),
        order_state_code=get_split_part(street, " ", 2),
        order_zip_code=_fallback_zip(address),
    )
    empty = make_struct(**dict.fromkeys(ADDRESS_FIELDS, lit(None).cast("string")))
    return (
        when(address_format == THREE_PART, three_part)
        .when(address_format == TWO_PART, two_part)
        .otherwise(empty)
    )


def _has_parts(address: Column, least_spaces: tuple[int, ...]) -> Column:
    """Check for one comma-separated part per entry, each with at least that many spaces."""
    part_patterns = ("[^, ]*+ " * spaces + "[^,]*+" for spaces in least_spaces)
    return address.rlike(r"\A" + ",".join(part_patterns) + r"\z")


def _fallback_zip(address: Column) -> Column:
    shortfall = FALLBACK_ZIP_LENGTH - length(address)
    return left(address, when(shortfall < 0, FALLBACK_ZIP_LENGTH).otherwise(shortfall))
