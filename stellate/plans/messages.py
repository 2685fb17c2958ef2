"""Message jobs: staging rows to sale messages and sale messages back to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_codec import REJECT_REASON, decode, encode
from ..schemas import MESSAGE_FIELDS, STAGING_COLUMNS
from ..sources.tables import read_table, write_and_read, write_table
from .common import output, persisted


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each staging row as one compact JSON object of text values, NULL as ''."""
    staging = read_table(spark, folder, "mock_data")
    return staging.select(encode(staging, STAGING_COLUMNS).alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Topic rows to msg_offset, the 45 typed fields and ``reject_reason``."""
    return decode(messages, "value", MESSAGE_FIELDS, ["msg_offset"])


def json_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the sale topic into typed fields; messages that fail go to a rejects table."""
    job = "json_decode"
    decoded = persisted(decode_messages(read_table(spark, folder, "sale_messages")))
    write_table(
        decoded.where(F.col(REJECT_REASON).isNotNull()).select("msg_offset", F.col(REJECT_REASON).alias("reason")),
        output(spark, job, "message_rejects"),
    )
    good = decoded.where(F.col(REJECT_REASON).isNull()).drop(REJECT_REASON)
    stored = write_and_read(good, output(spark, job, "messages"))
    decoded.unpersist()
    return stored


def _text_sql(name: str) -> str:
    return f"coalesce(CAST({name} AS VARCHAR), '')"


_LOWER_ESCAPES_SQL = "json_object({pairs})"
for _code in ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]:
    _LOWER_ESCAPES_SQL = f"replace({_LOWER_ESCAPES_SQL}, '\\u{_code}', '\\u{_code.lower()}')"

# Every staging row as a JSON object of text members, in column order.
JSON_ENCODE_SQL = (
    "SELECT CAST("
    + _LOWER_ESCAPES_SQL.format(pairs=", ".join(f"'{c}', {_text_sql(c)}" for c in STAGING_COLUMNS))
    + " AS VARCHAR) AS value FROM mock_data"
)


def _convert_sql(text: str, dtype) -> str:
    kind = dtype.simpleString()
    if kind == "int":
        return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    if kind.startswith("decimal"):
        return (
            f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN TRY_CAST({text} AS {kind.upper()}) END"
        )
    return text


def _decode_sql() -> str:
    texts = ", ".join(f"value->>'$.{name}' AS {name}" for name, _ in MESSAGE_FIELDS)
    typed = ", ".join(f"{_convert_sql(name, dtype)} AS {name}" for name, dtype in MESSAGE_FIELDS)
    ok = " AND ".join(
        f"({name} IS NULL OR {name} = '' OR {_convert_sql(name, dtype)} IS NOT NULL)"
        for name, dtype in MESSAGE_FIELDS
        if dtype.simpleString() != "string"
    )
    return (
        f"WITH t AS (SELECT msg_offset, {texts} FROM sale_messages WHERE value IS NOT NULL "
        "AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' AND regexp_matches(value, '\\}\\s*$')) "
        f"SELECT msg_offset, {typed} FROM t WHERE {ok}"
    )


# Typed fields of every message that is one JSON object with convertible numbers.
JSON_DECODE_SQL = _decode_sql()
