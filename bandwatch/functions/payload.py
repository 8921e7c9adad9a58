"""Column expressions that turn device payloads into typed reading fields.

Every function here returns a ``Column`` built from Spark's own JSON and cast
expressions, so parsing runs inside whole-stage code generation on the JVM and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

# The fixed wire schema of one reading. Devices may send more fields; they are ignored.
READING_SCHEMA = StructType(
    [
        StructField("sensor_id", StringType(), True),
        StructField("timestamp", DoubleType(), True),
        StructField("temperature", IntegerType(), True),
        StructField("humidity", IntegerType(), True),
    ]
)

# The payload's own field names, the ones the schema reads.
SCHEMA_FIELD_NAMES = ("sensor_id", "timestamp", "temperature", "humidity")

# Spark's JSON reader accepts the non-finite tokens NaN and Infinity both bare and
# quoted. A quoted text is not a number, so a non-finite value counts only when
# the timestamp field was not written as a JSON string.
_QUOTED_TIMESTAMP = r'"timestamp"\s*:\s*"'

# The raw token after "sensor_id": a number as written, or the start of a literal, object or array.
_SENSOR_ID_TOKEN = r'"sensor_id"\s*:\s*(-?[0-9][0-9.eE+-]*|true|false|\{|\[)'

# First characters of the text the JSON reader produces for a non-string sensor_id token (it writes such
# tokens back out as JSON): a number, true, false, an object or an array.
_NON_STRING_STARTS = ["-", "0", "1", "2", "3", "4", "5", "6", "7", "8", "9", "t", "f", "{", "["]

# Bare non-finite numbers, which strict JSON readers reject. For them the text below stands in, which no device sends.
_NON_FINITE_VALUE = r"(:\s*)[-+]?(NaN|Infinity)"
_STAND_IN = "\u241anon-finite"

# A single object without others inside it, as devices send it. Only other texts pay for a second, exact parse.
_FLAT_OBJECT = r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*\z"


def bytes_to_text(col: Column | str) -> Column:
    """Read bytes as UTF-8 text; invalid sequences become replacement characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_valid_utf8(c.cast("string"))


def _as_list(text: Column) -> Column:
    """The text in brackets, parsed strictly: text after the first object shows as a second item or as an error."""
    finite = F.regexp_replace(text, _NON_FINITE_VALUE, f'$1"{_STAND_IN}"')
    return F.try_parse_json(F.concat(F.lit("["), finite, F.lit("]")))


def _holds_one_object(listed: Column) -> Column:
    first, second = (F.try_variant_get(listed, f"$[{i}]", "variant") for i in range(2))
    return F.coalesce(F.schema_of_variant(first).startswith("OBJECT") & second.isNull(), F.lit(False))


def one_object(text: Column) -> Column:
    """The text if it can be nothing but one JSON object, else null."""
    return F.when(text.rlike(_FLAT_OBJECT), text).when(_holds_one_object(_as_list(text)), text)


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text into the four-field reading struct.

    Bad fields become null and keep the others: a decimal or quoted number for an
    integer field, an integer beyond 32 bits, or quoted text for the timestamp.
    Fields of nested objects never count. Null, empty, cut-short or non-object text
    gives all four fields null. Surrounding white space and a final carriage return
    are ignored.
    """
    t = F.col(text) if isinstance(text, str) else text
    flat = t.rlike(_FLAT_OBJECT)
    own = lambda field: F.try_variant_get(_as_list(t), f"$[0].{field}", "variant")
    parsed = F.from_json(one_object(t), READING_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    ts = parsed.getField("timestamp")
    non_finite = F.isnan(ts) | (F.abs(ts) == F.lit(float("inf")))
    # Only the rare non-finite values look at how they were written.
    bare = F.when(flat, ~t.rlike(_QUOTED_TIMESTAMP)).otherwise(F.try_variant_get(own("timestamp"), "$", "string") == _STAND_IN)
    ts_checked = F.when(~non_finite | bare, ts)
    # A sensor id is a JSON string as is, or a JSON number's text as written; literals, objects and
    # arrays give null. Only ids that may stem from a non-string token look at the raw text.
    sid = parsed.getField("sensor_id")
    token = F.regexp_extract(t, _SENSOR_ID_TOKEN, 1)
    flat_id = F.when(token == F.lit(""), sid).when(token.rlike(r"^-?[0-9]"), token)
    # nested objects may have ids of their own: of all tokens, the one that has the outer id's value is it
    value = F.try_variant_get(own("sensor_id"), "$", "double")
    written = F.filter(F.regexp_extract_all(t, F.lit(_SENSOR_ID_TOKEN), F.lit(1)), lambda x: x.try_cast("double") == value)
    nested_id = F.when(F.schema_of_variant(own("sensor_id")) == "STRING", sid).otherwise(F.get(written, F.lit(0)))
    sid_checked = F.when(F.substring(sid, 1, 1).isin(*_NON_STRING_STARTS), F.when(flat, flat_id).otherwise(nested_id)).otherwise(sid)
    return F.struct(
        sid_checked.alias("sensor_id"),
        ts_checked.alias("timestamp"),
        parsed.getField("temperature").alias("temperature"),
        parsed.getField("humidity").alias("humidity"),
    )


# Below this many seconds (2^53 microseconds, about the year 2255) seconds times 10^6 as a double is off by less
# than a microsecond; beyond it the double loses whole microseconds and decimal scaling is needed.
_EXACT_DOUBLE_SECONDS = float(2**53) / 1_000_000


def event_time(seconds: Column | str) -> Column:
    """Epoch seconds (double) to a timestamp, cut to whole microseconds toward zero.

    Ordinary times take Spark's own double conversion (within a microsecond of
    the exact cut). Far-future values, such as milliseconds sent as seconds, are
    scaled as a decimal so they land on their exact microsecond. NaN, infinities
    and values beyond the timestamp range give null, never an error.
    """
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    exact = F.timestamp_micros(F.try_multiply(s.try_cast("decimal(38,9)"), F.lit(1_000_000)).try_cast("long"))
    return F.when(F.abs(s) < F.lit(_EXACT_DOUBLE_SECONDS), s.try_cast("timestamp")).otherwise(exact)


def object_keys(text: Column | str) -> Column:
    """Top-level field names of a JSON object, or null when the text is not one object.

    Bare NaN or Infinity values, which the payload parser accepts as numbers, are
    tolerated here too, so both agree on what counts as an object.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(_holds_one_object(_as_list(t)), F.json_object_keys(F.regexp_replace(t, _NON_FINITE_VALUE, "$10")))


def is_json_object(text: Column | str) -> Column:
    """True when the text holds one JSON object (possibly empty)."""
    return object_keys(text).isNotNull()


# Optional device fields some payloads carry besides the reading: battery voltage and firmware version.
DEVICE_SCHEMA = StructType(
    [
        StructField("battery", DoubleType(), True),
        StructField("fw", StringType(), True),
    ]
)


def parse_device_fields(text: Column | str) -> Column:
    """The optional battery (a JSON number, as a double) and fw (text) of a payload; null when absent or mistyped."""
    t = F.col(text) if isinstance(text, str) else text
    return F.from_json(one_object(t), DEVICE_SCHEMA, {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def text_field(text: Column | str, name: str) -> Column:
    """A payload's top-level field ``name`` if it is a JSON string, else null."""
    t = F.col(text) if isinstance(text, str) else text
    found = F.try_variant_get(_as_list(t), f"$[0].{name}", "variant")
    is_text = _holds_one_object(_as_list(t)) & (F.schema_of_variant(found) == "STRING")
    # most payloads lack optional fields: a look at the text saves them the parse
    return F.when(F.contains(t, F.lit(f'"{name}"')) & is_text, F.try_variant_get(found, "$", "string"))
