"""Topic message codec: records as JSON encoded twice, UTF-8, unkeyed.

Encoding serialises a record to a JSON object, then serialises that text again
as a JSON string literal.  Decoding accepts one or two layers and classifies
each message, so bad input is set aside with a reason instead of failing the
micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.schemas import REQUIRED_KEYS

# ISO-8601 with microseconds and a numeric offset, always in UTC.
WRITE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
# ISO-8601 times with an offset; seconds, their fraction and the offset's minutes may be absent.
READ_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)(?:Z|([+-]\d{2}):?(\d{2})?)$"

# Parse schema: followers is typed so a non-integer lands in the corrupt
# column; the other counts are read as text and cast leniently.
_PARSE = T.StructType([
    T.StructField("userID", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("friends", T.StringType()),
    T.StructField("statuses_count", T.StringType()),
    T.StructField("user_popularity", T.StringType()),
    T.StructField("tweetID", T.StringType()),
    T.StructField("tweetText", T.StringType()),
    T.StructField("tweetDate", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
BAD_JSON = "bad_json"
MISSING_KEY = "missing_key"
NULL_FIELD = "null_field"
BAD_TYPE = "bad_type"
REASONS = [NULL_VALUE, INVALID_UTF8, BAD_JSON, MISSING_KEY, NULL_FIELD, BAD_TYPE]


def encode_record(record: Column) -> Column:
    """UTF-8 bytes of a JSON string whose content is the record's JSON object.

    Nulls are kept as ``null`` and times carry microseconds and an offset.
    The second layer is ``to_json`` of a one-element array with its brackets
    cut off, which yields a correctly escaped JSON string literal.
    """
    opts = {"ignoreNullFields": "false", "timestampFormat": WRITE_TIME_FORMAT,
            "timeZone": "UTC"}
    inner = F.to_json(record, opts)
    wrapped = F.to_json(F.array(inner))
    literal = F.substring(wrapped, F.lit(2), F.length(wrapped) - 2)
    return F.encode(literal, "UTF-8")


def read_time(text: Column) -> Column:
    """An ISO-8601 time with offset as a timestamp; null for anything else."""
    hours, minutes = F.regexp_extract(text, READ_TIME, 2), F.regexp_extract(text, READ_TIME, 3)
    offset = F.when(hours == "", "Z").otherwise(F.concat(hours, F.lit(":"), F.when(minutes == "", "00").otherwise(minutes)))
    local = F.regexp_extract(text, READ_TIME, 1)
    seconds = F.when(F.length(local) == len("2021-04-19T10:00"), ":00").otherwise("")
    return F.concat(F.nullif(local, F.lit("")), seconds, offset).try_cast("timestamp")


def _single(text: Column) -> Column:
    """Whether a text is one JSON value with nothing after it.

    Spark stops reading at the end of an array, so a bracket in the text could end it early; with
    one more element behind the text that shows in the length.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def classify(messages: DataFrame) -> DataFrame:
    """Messages with ``reason`` and ``record``, from column ``value``.

    ``reason`` is null for an accepted message, else the first failing check
    in the order null value, invalid UTF-8, not a JSON object in one or two
    layers, required key missing, required field null, wrong type.
    ``record`` holds the ten typed record fields when the value is accepted.  ``faults`` names the fields at
    fault, if the value is an object: absent ones, required ones that are null, and those of a wrong type.

    Each value is unwrapped once and parsed twice, for its keys and for typed fields.  The parsed
    parts pass through ``explode``, which keeps Spark from copying the parsers into later filters.
    """
    text = F.col("value").cast("string")
    strict = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowSingleQuotes": "false"}
    # A single-layer object is parsed as it came; only a JSON string is unwrapped.
    inner = F.when(F.ltrim(text).startswith('"'), F.get_json_object(text, "$")).otherwise(text)
    opened = messages.select("*", F.explode(F.array(F.struct(
        F.when(_single(text), inner).alias("inner"), F.is_valid_utf8(text).alias("valid")))).alias("_open"))
    inner = F.col("_open.inner")
    parsed = opened.select("*", F.explode(F.array(F.struct(
        F.when(_single(inner) & F.ltrim(inner).startswith("{"),
               F.map_keys(F.from_json(inner, "map<string,string>", {"allowSingleQuotes": "false"}))).alias("keys"),
        F.from_json(inner, _PARSE, strict).alias("fields")))).alias("_parsed"))
    fields, keys = F.col("_parsed.fields"), F.col("_parsed.keys")
    # array_except evaluates the key list once; a lambda referring to it
    # would read the keys again for every required one.
    absent = F.array_except(F.array(*[F.lit(k) for k in REQUIRED_KEYS]), keys)
    has_all = F.size(absent) == 0
    null_field = fields["tweetID"].isNull() | fields["tweetText"].isNull() | fields["username"].isNull()
    when_ts = read_time(fields["tweetDate"])
    null = [F.when(fields[k].isNull(), k) for k in ("tweetID", "tweetText", "username")]
    mistyped = [F.when(fields["_corrupt"].isNotNull(), "followers"), F.when(when_ts.isNull(), "tweetDate")]
    faults = F.array_union(absent, F.array_compact(F.array(*null, *mistyped)))
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(~F.col("_open.valid"), F.lit(INVALID_UTF8))
              .when(keys.isNull(), F.lit(BAD_JSON))
              .when(~has_all, F.lit(MISSING_KEY))
              .when(null_field, F.lit(NULL_FIELD))
              .when(fields["_corrupt"].isNotNull() | when_ts.isNull(), F.lit(BAD_TYPE)))
    record = F.struct(
        fields["userID"].alias("userID"),
        fields["username"].alias("username"),
        fields["location"].alias("location"),
        fields["followers"].alias("followers"),
        fields["friends"].try_cast("long").alias("friends"),
        fields["statuses_count"].try_cast("long").alias("statuses_count"),
        fields["user_popularity"].alias("user_popularity"),
        fields["tweetID"].alias("tweetID"),
        fields["tweetText"].alias("tweetText"),
        when_ts.alias("tweetDate"),
    )
    return parsed.select(*[messages[c] for c in messages.columns], reason.alias("reason"), record.alias("record"), faults.alias("faults"))
