"""The sale message format: one flat JSON object of text values per sale.

``encode`` writes each row as compact JSON whose members are all strings
(NULL as ''), with non-ASCII text kept as UTF-8. ``decode`` reads members
by name as text, then converts the numeric ones with the staging rules;
messages that are not one JSON object, or whose numbers do not convert,
are set aside with a reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .coerce import convert, failed

# Control characters whose JSON escape has hex letters; the writer spells
# them upper-case and the message format wants lower-case.
_UPPER_HEX_ESCAPES = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]
_ANY_UPPER_ESCAPE = r"\\u00(0[BEF]|1[A-F])"

CORRUPT = "_corrupt_record"
REJECT_REASON = "reject_reason"


def _lower_escapes(json_text: Column) -> Column:
    fixed = json_text
    for code in _UPPER_HEX_ESCAPES:
        # Only an escape preceded by an even run of backslashes is a real escape.
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*)\\u" + code, r"$1\\u" + code.lower())
    return F.when(json_text.rlike(_ANY_UPPER_ESCAPE), fixed).otherwise(json_text)


def as_text(c: Column) -> Column:
    """A value as message text: integers as digits, decimals at their scale, dates ISO, NULL as ''."""
    return F.coalesce(c.cast("string"), F.lit(""))


def encode(df: DataFrame, columns: Sequence[str]) -> Column:
    """JSON object text of ``columns`` (in order), every member a string."""
    packed = F.struct(*[as_text(F.col(c)).alias(c) for c in columns])
    return _lower_escapes(F.to_json(packed))


def _text_schema(fields: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType(
        [T.StructField(name, T.StringType()) for name, _ in fields] + [T.StructField(CORRUPT, T.StringType())]
    )


_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _plain_number(value: Column, text: Column, name: str) -> Column:
    """``text`` of the member ``name``, with bare numbers that were read in scientific notation written out."""
    exact = F.from_json(value, T.StructType([T.StructField(name, T.DecimalType(38, 10))]))[name].cast("string")
    # Text is never read as a double, so this tells a bare number from a quoted one.
    number = F.from_json(value, T.StructType([T.StructField(name, T.DoubleType())]))[name].isNotNull()
    bare = text.rlike(r"^-?[0-9.]+E-?[0-9]+\z") & number
    return F.when(bare, exact).otherwise(text)


def decode(df: DataFrame, value: str, fields: Sequence[tuple[str, T.DataType]], keep: Sequence[str]) -> DataFrame:
    """Decode ``value`` into typed ``fields``; add ``reject_reason`` (NULL when the message is good).

    Members are read as text, so quoted and bare numbers both convert; ''
    gives NULL; a missing member or JSON null gives NULL; unknown members
    are ignored. A NULL value, text that is not one JSON object, or a
    numeric member that does not convert makes the reason non-NULL.
    """
    # Read as the only element of an array: the parser stops after a first object, but not inside an array.
    listed = F.from_json(F.concat(F.lit("["), F.col(value), F.lit("]")), T.ArrayType(_text_schema(fields)), _PARSE_OPTIONS)
    parsed = df.select(*keep, F.col(value).alias("_value"), listed.alias("_list")).withColumn("_j", F.get("_list", F.lit(0)))
    is_object = F.coalesce(
        (F.size("_list") == 1) & F.col("_j").isNotNull() & F.col(f"_j.{CORRUPT}").isNull() & F.col("_value").rlike(r"\A\s*\{"), F.lit(False)
    )
    typed = {}
    failures = []
    for name, dtype in fields:
        text = F.col(f"_j.{name}")
        if isinstance(dtype, T.DecimalType):
            text = _plain_number(F.col("_value"), text, name)
        converted = convert(text, dtype)
        typed[name] = converted
        if not isinstance(dtype, T.StringType):
            failures.append(F.when(failed(text, converted, dtype, empty_fails=False), F.lit(name)))
    bad_fields = F.concat_ws(",", *failures) if failures else F.lit("")
    reason = (
        F.when(F.col("_value").isNull(), F.lit("null message"))
        .when(~is_object, F.lit("not a JSON object"))
        .when(bad_fields != F.lit(""), F.concat(F.lit("does not convert: "), bad_fields))
    )
    return parsed.select(
        *keep,
        *[F.when(is_object, c).alias(name) for name, c in typed.items()],
        reason.alias(REJECT_REASON),
    )
