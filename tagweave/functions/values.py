"""Column expressions for tag values and user ids.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag value type codes and the column type a tag table stores for each:
# '1' integer, '2' decimal (bare decimal means decimal(10,0)), '3' text,
# '4' date kept as text.
VALUE_TYPES = {"1": "bigint", "2": "decimal(10,0)", "3": "string", "4": "string"}

# Index table that holds the bitmaps of each value type code.
INDEX_TABLES = {"1": "long", "2": "decimal", "3": "string", "4": "date"}

# Index table names in the order the index job writes them.
INDEX_TABLE_ORDER = ("string", "long", "decimal", "date")

# Largest user id a bitmap can hold: the largest signed 64-bit integer.
MAX_UID_TEXT = "9223372036854775807"

# Value a missing or empty profile cell takes in the index.
MISSING_DEFAULT = "0"


class CatalogError(ValueError):
    """A catalog entry that a run cannot use."""


def value_type_of(type_code: str | None) -> str:
    """Stored column type for a value type code; unknown codes raise."""
    if type_code not in VALUE_TYPES:
        raise CatalogError(f"unknown tag value type code {type_code!r}")
    return VALUE_TYPES[type_code]


def index_table_of(type_code: str | None) -> str:
    if type_code not in INDEX_TABLES:
        raise CatalogError(f"unknown tag value type code {type_code!r}")
    return INDEX_TABLES[type_code]


def is_numeric_type(type_code: str) -> bool:
    return type_code in ("1", "2")


def typed_value_strict(value: Column, type_code: str, what: str = "tag value") -> Column:
    """Convert a value to the tag's stored type, raising on values that do not convert.

    Numeric conversion rounds half away from zero. The check does not depend
    on the session's ANSI setting: a non-NULL input that gives NULL raises.
    """
    target = value_type_of(type_code)
    if target == "string":
        return value.cast("string")
    converted = value.try_cast(target)
    return F.when(value.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(
            F.concat(
                F.lit(f"{what} does not convert to {target}: "), value.cast("string")
            )
        )
    )


def typed_value_lenient(value: Column, type_code: str) -> Column:
    """Read a stored text value as the tag's type; text that is no number gives NULL."""
    target = value_type_of(type_code)
    if target == "string":
        return value
    return value.try_cast(target)


def missing_as_default(value: Column) -> Column:
    """NULL and the empty text become '0'; everything else, spaces included, stays."""
    return F.when(value.isNull() | (value == F.lit("")), F.lit(MISSING_DEFAULT)).otherwise(
        value
    )


def missing_as_default_sql(column: str) -> str:
    """The same rule as :func:`missing_as_default`, as a SQL expression."""
    return f"CASE WHEN {column} IS NULL OR {column} = '' THEN '0' ELSE {column} END"


def uid_is_valid(uid: Column) -> Column:
    """True when a text user id is ASCII digits only and fits a signed 64-bit integer."""
    return F.coalesce(
        uid.rlike("\\A[0-9]+\\z") & uid.try_cast("bigint").isNotNull(), F.lit(False)
    )


def uid_as_long(uid: Column) -> Column:
    """Parse a valid text user id; ids that are not valid give NULL."""
    return F.when(uid_is_valid(uid), uid.try_cast("bigint"))


def uid_as_long_strict(uid: Column) -> Column:
    """Parse a text user id, raising an error that names the first invalid one met."""
    return F.when(uid_is_valid(uid), uid.try_cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("invalid user id: '"), F.coalesce(uid, F.lit("NULL")), F.lit("'")))
    )


def uid_problem(uid: Column) -> Column:
    """Why a text user id is not usable, or NULL when it is.

    The first that applies of: 'empty', 'sign', 'space', 'range',
    'not_a_number'.
    """
    return (
        F.when(uid_is_valid(uid), F.lit(None).cast("string"))
        .when(uid == F.lit(""), F.lit("empty"))
        .when(uid.startswith("-") | uid.startswith("+"), F.lit("sign"))
        .when(uid.rlike("[\\s\\p{Z}]"), F.lit("space"))
        .when(uid.rlike("\\A[0-9]+\\z"), F.lit("range"))
        .otherwise(F.lit("not_a_number"))
    )


def is_identifier(code: Column) -> Column:
    """Tag codes must be letters, digits and underscores to name a table."""
    return F.coalesce(code.rlike("\\A[A-Za-z0-9_]+\\z"), F.lit(False))


def plain_uid(uid: Column) -> Column:
    """A stored uid without the spaces around it and the leading zeros that it may have."""
    return F.regexp_replace(F.trim(uid), "^0+(?=.)", "")
