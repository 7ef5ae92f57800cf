"""JSON messages: decoding one object per message, and encoding rows.

A message is decodable when its text is exactly one JSON object, blanks
around it allowed. It is parsed once, as the first element of a JSON array
whose second element is a marker: only one whole object leaves the marker in
second place, so text behind the object, several objects, empty text, arrays
and scalars all fail. The marker is a string as long as the message, so no
message has room for one of its own. Names and texts take double quotes.
Fields bind by exact name; a value that does not fit its type is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Field of the element that is put behind the message.
END = "_end"


def _parse(text: Column, schema: T.StructType, of_array: bool) -> Column:
    mark = F.repeat(F.lit("~"), F.length(text))
    element = T.StructType([*schema.fields, T.StructField(END, T.StringType())])
    opening, closing = (",[", "]]") if of_array else (",", "]")
    wrapped = F.concat(F.lit("["), text, F.lit(f'{opening}{{"{END}":"'), mark, F.lit(f'"}}{closing}'))
    values = F.from_json(wrapped, T.ArrayType(T.ArrayType(element) if of_array else element),
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.struct(values.alias("values"), mark.alias("mark"))


def parse_single_object(msg: Column, schema: T.StructType) -> Column:
    """The parsed text and its marker: :func:`is_single` tests them, :func:`value_of` is the record."""
    return _parse(msg, schema, of_array=False)


def parse_single_array(text: Column, schema: T.StructType) -> Column:
    """As :func:`parse_single_object`, for an array of records; test it with ``of_array``."""
    return _parse(text, schema, of_array=True)


def value_of(parsed: Column) -> Column:
    return F.get(parsed["values"], F.lit(0))


def is_single(parsed: Column, of_array: bool = False) -> Column:
    """True when the text was exactly one JSON value of the asked kind."""
    values = parsed["values"]
    last = F.get(values, F.lit(1))
    marker = (F.get(last, F.lit(0)) if of_array else last)[END]
    return F.coalesce((F.size(values) == 2) & value_of(parsed).isNotNull() & (marker == parsed["mark"]), F.lit(False))


def single_record(df: DataFrame, text: Column, schema: T.StructType, keep: list[str]) -> DataFrame:
    """The ``keep`` columns and ``_record``: the text's record, or null when it is not exactly one
    JSON object. The test stands here once: repeated for every field, it makes a generated
    method that is too long for the JVM to compile."""
    staged = df.select(*keep, parse_single_object(text, schema).alias("_parsed"))
    return staged.select(*keep, F.when(is_single(F.col("_parsed")), value_of(F.col("_parsed"))).alias("_record"))


def decode_messages(df: DataFrame, schema: T.StructType, msg: str = "msg",
                    keep: list[str] | None = None, flag: str | None = "decoded") -> DataFrame:
    """Typed record fields of each message, one output row per message.

    ``keep`` lists input columns carried along (such as the message position);
    ``flag`` names a boolean column that says whether the message decoded.
    Rows that do not decode have all record fields null. Each message is
    parsed once: the fields come out of a one-record ``inline``, which later
    filters cannot be pushed below."""
    staged, found = single_record(df, F.col(msg), schema, keep or []), F.col("_record")
    record = F.struct(*([found.isNotNull().alias(flag)] if flag else []), *[found[f.name].alias(f.name) for f in schema.fields])
    return staged.select(*(keep or []), F.inline(F.array(record)))


def decoded_records(df: DataFrame, schema: T.StructType, msg: str = "msg",
                    keep: list[str] | None = None) -> DataFrame:
    """Only the messages that decode, as typed records (one parse per message:
    the decoded array is unpacked by ``inline``, empty for other messages)."""
    parsed = parse_single_object(F.col(msg), schema)
    staged = df.select(*(keep or []), parsed.alias("_parsed"))
    record = value_of(F.col("_parsed"))
    one = F.when(is_single(F.col("_parsed")), F.array(F.struct(*[record[f.name].alias(f.name) for f in schema.fields])))
    return staged.select(*(keep or []), F.inline(one))


def encode_json(df: DataFrame, out: str = "msg") -> DataFrame:
    """One single-line JSON object per row under ``out``; null fields are left
    out, text becomes JSON strings and numbers JSON numbers."""
    return df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias(out))
