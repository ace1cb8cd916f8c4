"""Validation and encoding of stop and vehicle ids. Comparisons are case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, conv, lit, when

# Sentinel value the feed sends for an unknown stop.
NULL_STOP_ID = "null"
# First field of the catalogue's CSV header. Appends can leave header rows mixed in with the data.
HEADER_ID = "naptanId"


def has_stop_id() -> Column:
    """Check that ``naptan_id`` is neither null nor the feed's unknown-stop sentinel."""
    return col("naptan_id") != NULL_STOP_ID


def is_catalogue_id() -> Column:
    """Check that ``naptan_id`` is not null, the unknown-stop sentinel or a CSV header value."""
    return ~col("naptan_id").isin(NULL_STOP_ID, HEADER_ID)


def is_header() -> Column:
    """Check whether the row is a CSV header. Null-safe, so negating it keeps rows with a null id."""
    return col("naptan_id").eqNullSafe(HEADER_ID)


def packed_stop_id() -> dict[str, Column]:
    """Encode a non-null ``naptan_id`` as a collision-free two-column key that reduces shuffle size.

    Standard ids of up to twelve digits and uppercase letters are packed into a bigint. Other ids remain strings.
    """
    is_packable = col("naptan_id").rlike(r"\A[1-9A-Z][0-9A-Z]{0,11}\z")
    return {
        "stop_number": coalesce(
            when(is_packable, conv("naptan_id", 36, 10).cast("bigint")), lit(0)
        ),
        "stop_text": coalesce(when(~is_packable, col("naptan_id")), lit("")),
    }


def has_vehicle_id() -> Column:
    """Check that ``vehicle_id`` is neither null nor empty, so the vehicle can be tracked across rows."""
    return col("vehicle_id") != ""
