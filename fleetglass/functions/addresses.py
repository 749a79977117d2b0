"""Parse the subnet and host from device-reported IPv4 addresses.

An octet may be any 16-bit integer: a sign, leading zeros and surrounding ASCII whitespace are
accepted, and there is no 0..255 range check. Unparseable addresses map to a negative error code
instead of null, so each failure type remains visible in aggregate counts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, substring_index, when

# Error codes: null or empty address, wrong number of octets, and unparseable octet.
MISSING = -1
INVALID_FORMAT = -2
INVALID_OCTET = -3

_ANY_OCTET = r"[^.]*"
_INTEGER_OCTET = r"\s*[+-]?\d+\s*"
# Fast path: covers nearly all addresses and is several times faster to match.
_DOTTED_QUAD = r"\d+\.\d+\.\d+\.\d+"


def _matches_octets(ip: Column, subnet_pattern: str, host_pattern: str) -> Column:
    return ip.rlike(
        rf"\A(?:{_DOTTED_QUAD}|(?:{subnet_pattern}\.){{3}}{host_pattern})\z"
    )


def _get_octet(ip: Column, position: int) -> Column:
    return substring_index(substring_index(ip, ".", position), ".", -1).try_cast(
        "smallint"
    )


def _anchor_or_null(ip: Column) -> Column:
    a, b, c = (_get_octet(ip, position).cast("bigint") for position in (1, 2, 3))
    return when(
        _matches_octets(ip, _INTEGER_OCTET, _ANY_OCTET), a * 65536 + b * 256 + c
    )


def _host_or_null(ip: Column) -> Column:
    return when(_matches_octets(ip, _ANY_OCTET, _INTEGER_OCTET), _get_octet(ip, 4))


def _error_code(ip: Column) -> Column:
    return (
        when(ip.isNull() | (ip == ""), MISSING)
        .when(_matches_octets(ip, _ANY_OCTET, _ANY_OCTET), INVALID_OCTET)
        .otherwise(INVALID_FORMAT)
    )


def ip_anchor(ip: Column) -> Column:
    """Return the /24 subnet of ``a.b.c.d`` as ``a*65536 + b*256 + c``, or an error code."""
    return coalesce(_anchor_or_null(ip), _error_code(ip).cast("bigint"))


def ip_host(ip: Column) -> Column:
    """Return the last octet of ``a.b.c.d``, or an error code."""
    return coalesce(_host_or_null(ip), _error_code(ip).cast("smallint"))


def ip_problem(ip: Column) -> Column:
    """Return the error code for the full address, or null if all four octets parse.

    Unlike :func:`ip_anchor` and :func:`ip_host`, this cannot be mistaken for a negative octet.
    """
    return when(
        _anchor_or_null(ip).isNull() | _host_or_null(ip).isNull(), _error_code(ip)
    )
