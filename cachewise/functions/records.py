"""Posting records: strict JSON decoding and encoding as Spark column expressions.

A posting travels as JSON text with seven fields. Decoding follows the rules of a
strict object mapper: the payload must be one JSON object whose names are all known
posting fields (exact case); numbers and booleans are accepted for text fields, numeric
fields accept integer strings and fractional numbers (integer part kept), and anything
else rejects the whole record. Everything runs inside the JVM: the payload is parsed
once by ``from_json`` into VARIANT fields, so each field's JSON type stays visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The posting fields, in the order the topics write them.
POSTING_FIELDS = ("company", "location", "seniority", "scraped_on", "title", "url", "uuid")
TEXT_FIELDS = ("company", "location", "title", "url", "uuid")

POSTING_SCHEMA = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("seniority", T.IntegerType()),
        T.StructField("scraped_on", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("uuid", T.StringType()),
    ]
)

# Decode outcomes.
STATUS_OK = "ok"
STATUS_NULL = "null_record"
STATUS_MALFORMED = "malformed"

# Kafka's default producer limit on one record (key plus value), in bytes.
MAX_RECORD_BYTES = 1_048_576

_CORRUPT = "_corrupt_payload"
_VARIANT_SCHEMA = ", ".join(f"{f} variant" for f in POSTING_FIELDS) + f", {_CORRUPT} string"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1
_LONG_MIN, _LONG_MAX = -(2**63), 2**63 - 1
# An integer written as a string, with the surrounding control characters and spaces
# that Java's String.trim removes.
_INT_STRING = r"^[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*$"
# The JSON literal null as the whole record (a token boundary must follow it).
_NULL_LITERAL = r"(?s)^[ \t\r\n]*null([^A-Za-z0-9_$].*)?$"


def _whole_number(t: str, lo: int, hi: int) -> Column:
    """The integer value of a numeric field from its staged columns ``{t}_type``,
    ``{t}_text`` and ``{t}_double`` (null when it has none).

    Integral and decimal JSON numbers and integer strings are converted exactly from
    their text; fractional numbers keep their integer part (truncation toward zero);
    doubles are range-checked against [lo, hi] before truncation. Booleans, objects,
    arrays and non-integer strings have no value.
    """
    vtype, text, as_double = F.col(f"{t}_type"), F.col(f"{t}_text"), F.col(f"{t}_double")
    str_int = F.regexp_extract(text, _INT_STRING, 1)
    integral = (
        F.when(
            vtype.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | vtype.startswith("DECIMAL"),
            F.regexp_extract(text, r"^(-?[0-9]+)", 1).try_cast("decimal(38,0)"),
        )
        .when((vtype == "STRING") & (str_int != ""), str_int.try_cast("decimal(38,0)"))
        .when(
            vtype.isin("DOUBLE", "FLOAT")
            & (as_double > F.lit(float(lo) - 1.0))
            & (as_double < F.lit(float(hi) + 1.0)),
            (F.floor(F.abs(as_double)) * F.signum(as_double)).cast("decimal(38,0)"),
        )
    )
    return integral


def _text_value(payload: Column, field: str) -> Column:
    """The text of a field; a number keeps its digits as written (``12.50``, ``1e3``).

    VARIANT normalises numbers, so for these rare rows the digits are taken from the payload:
    without escapes and string values, the first brace ends the object and only names have quotes.
    """
    vtype, text = F.col(f"__{field}_type"), F.col(f"__{field}_text")
    bare = F.regexp_replace(F.regexp_replace(payload, r"(?s)\\.", ""), r':\s*"[^"]*"', ":")
    numbers = F.regexp_extract_all(
        F.substring_index(bare, "}", 1), F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1)
    )
    is_number = vtype.isin("BIGINT", "DOUBLE", "FLOAT") | vtype.startswith("DECIMAL")
    return F.when(is_number, F.coalesce(F.try_element_at(numbers, F.lit(-1)), text)).otherwise(text)


_decode_cache: dict[tuple, list[list[Column]]] = {}


def _decode_stages(payload: str, prefix: str, key: tuple) -> list[list[Column]]:
    """The decode as a chain of projections, each computing its values once per row.

    A single projection would repeat the type probes and conversions inside every CASE
    branch that uses them (subexpression elimination does not reach into conditional
    branches), so intermediate results are staged as columns. The expressions are
    unresolved and reusable, so they are built once per Spark context.
    """
    if key in _decode_cache:
        return _decode_cache[key]
    p = F.col(payload)
    stage1 = [
        F.from_json(p, _VARIANT_SCHEMA, _PARSE_OPTIONS).alias("__v"),
        F.json_object_keys(p).alias("__names"),
        (p.isNull() | p.rlike(_NULL_LITERAL)).alias("__null"),
    ]
    v = F.col("__v")
    stage2 = [F.col("__v"), F.col("__names"), F.col("__null")]
    for f in POSTING_FIELDS:
        stage2.append(F.call_function("schema_of_variant", v[f]).alias(f"__{f}_type"))
        stage2.append(v[f].cast("string").alias(f"__{f}_text"))
    for f in ("seniority", "scraped_on"):
        stage2.append(F.call_function("try_variant_get", v[f], F.lit("$"), F.lit("double")).alias(f"__{f}_double"))
    sen_int = _whole_number("__seniority", _INT_MIN, _INT_MAX)
    scr_int = _whole_number("__scraped_on", _LONG_MIN, _LONG_MAX)
    stage3 = [F.col("__v"), F.col("__names"), F.col("__null")]
    stage3 += [F.col(f"__{f}_type") for f in POSTING_FIELDS]
    stage3 += [F.col("__seniority_text"), F.col("__scraped_on_text")]
    stage3 += [_text_value(p, f).alias(f"__{f}_text") for f in TEXT_FIELDS]
    stage3 += [sen_int.alias("__seniority_int"), scr_int.alias("__scraped_on_int")]

    def number_ok(t: str, lo: int, hi: int) -> tuple[Column, Column, Column]:
        vtype, text, n = F.col(f"{t}_type"), F.col(f"{t}_text"), F.col(f"{t}_int")
        absent = vtype.isNull() | (vtype == "VOID")
        empty = (vtype == "STRING") & (text == "")
        in_range = n.isNotNull() & (n >= F.lit(lo)) & (n <= F.lit(hi))
        return absent, empty, in_range

    known = F.array(*[F.lit(f) for f in POSTING_FIELDS])
    checks = [
        v.isNotNull(),
        v[_CORRUPT].isNull(),
        F.col("__names").isNotNull(),
        F.forall(F.col("__names"), lambda k: F.array_contains(known, k)),
    ]
    for f in TEXT_FIELDS:
        vt = F.col(f"__{f}_type")
        checks.append(~(F.coalesce(vt.startswith("OBJECT") | vt.startswith("ARRAY"), F.lit(False))))
    s_abs, s_empty, s_ok = number_ok("__seniority", _INT_MIN, _INT_MAX)
    c_abs, c_empty, c_ok = number_ok("__scraped_on", _LONG_MIN, _LONG_MAX)
    checks += [s_abs | s_empty | s_ok, c_abs | c_empty | c_ok]
    is_ok = checks[0]
    for c in checks[1:]:
        is_ok = is_ok & F.coalesce(c, F.lit(False))
    status = (
        F.when(F.col("__null"), F.lit(STATUS_NULL))
        .when(is_ok, F.lit(STATUS_OK))
        .otherwise(F.lit(STATUS_MALFORMED))
    )
    values = {f: F.col(f"__{f}_text") for f in TEXT_FIELDS}
    values["seniority"] = F.when(s_ok, F.col("__seniority_int")).otherwise(F.lit(0)).cast("int")
    values["scraped_on"] = F.when(c_ok, F.col("__scraped_on_int")).cast("bigint")
    stage4 = [status.alias(f"{prefix}status")] + [values[f].alias(f"__{f}_value") for f in POSTING_FIELDS]
    decoded = F.col(f"{prefix}status") == STATUS_OK
    # The last stage is a generator: filters on the decoded columns (``status = 'ok'``)
    # stay above it instead of being pushed down with every staged definition inlined.
    stage5 = [
        F.inline(
            F.array(
                F.struct(
                    F.col(f"{prefix}status").alias(f"{prefix}status"),
                    *[
                        F.when(decoded, F.col(f"__{f}_value")).cast(POSTING_SCHEMA[f].dataType).alias(f"{prefix}{f}")
                        for f in POSTING_FIELDS
                    ],
                )
            )
        )
    ]
    _decode_cache[key] = [stage1, stage2, stage3, stage4, stage5]
    return _decode_cache[key]


def with_decoded_payload(df: DataFrame, payload: str = "payload", prefix: str = "") -> DataFrame:
    """Add ``status`` and the seven posting fields decoded from the JSON text column ``payload``.

    ``status`` is ``ok``, ``null_record`` (null bytes or the literal ``null``) or ``malformed``;
    fields are null unless the record is ok. An absent, null or empty-string seniority reads
    as 0, and other absent or null fields stay null.
    """
    sc = df.sparkSession.sparkContext
    stages = _decode_stages(payload, prefix, (payload, prefix, id(sc._jvm), sc.applicationId))
    replaced = {f"{prefix}status", *[f"{prefix}{f}" for f in POSTING_FIELDS]}
    kept = [F.col(c) for c in df.columns if c not in replaced]
    out = df
    for stage in stages:
        out = out.select(*kept, *stage)
    return out


def encode_posting(*, prefix: str = "") -> Column:
    """JSON text of the seven posting fields, writing null fields as ``null``."""
    return F.to_json(
        F.struct(*[F.col(f"{prefix}{f}").alias(f) for f in POSTING_FIELDS]),
        {"ignoreNullFields": "false"},
    )


def record_bytes(key: Column, value: Column) -> Column:
    """UTF-8 size of a keyed record, a null key or value counting as 0 bytes."""
    return F.coalesce(F.octet_length(key), F.lit(0)).cast("bigint") + F.coalesce(
        F.octet_length(value), F.lit(0)
    ).cast("bigint")
