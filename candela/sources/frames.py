"""Decoding of landed live-stream (kline) frames.

A frame is one raw message: ``{"e": "kline", "E": .., "s": .., "k": {...}}``.
Keys of ``k`` are case-sensitive (``t``/``T``, ``v``/``V``, ``q``/``Q``), so fields
are read by path from a variant, and not from a struct, which would make those
keys ambiguous. Numbers may be quoted or bare. A message that repeats a key
within one object counts as unparsable, as its value is anyone's guess. The
same column expressions decode a batch DataFrame and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.days import epoch_ms, utc_day
from candela.operators.clean import normal_symbol
from candela.schema import CANDLE_COLUMNS, CANDLE_FIELDS, DAY_MS, FRAME_KEYS, LONG_FIELDS

def _text(path: str) -> Column:
    """The value at ``path`` of a parsed frame, as text."""
    return F.try_variant_get("__json", f"$.{path}", "string")


def _typed(field: str) -> Column:
    return _text(f"k.{FRAME_KEYS[field]}").try_cast("bigint" if field in LONG_FIELDS else "double")


def parse_frames(frames: DataFrame) -> DataFrame:
    """Add ``__json``: the message of each frame as a variant, null where it is not a JSON object.

    The parser passes over what follows a value, but not inside an array, so the text is parsed as
    an array's only element. A text could close that array itself, if it holds a bracket to do so
    with; such a text must also parse inside an object, as none can close both.
    """
    value = F.col("value")
    parsed = _once(frames, "__array", F.when(
        value.rlike(r"^[ \t\r\n]*\{"), F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))))
    closes = value.contains("]") & F.try_parse_json(F.concat(F.lit('{"value":'), value, F.lit("}"))).isNull()
    only = F.try_variant_get("__array", "$[1]", "variant").isNull() & ~closes
    return _once(parsed, "__json", F.when(only, F.try_variant_get("__array", "$[0]", "variant"))).drop("__array")


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column through a one-row generator, whose output is computed once per row.

    The optimizer would substitute a plain column into every filter and column that reads it, and so
    parse the same text many times.
    """
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def _has_kline() -> Column:
    """Whether ``k`` is an object: it has a field, or else its type says so."""
    kind = F.schema_of_variant(F.try_variant_get("__json", "$.k", "variant"))
    return _text("k.t").isNotNull() | F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def _closed_flag() -> Column:
    """``k.x`` where that is true or false; null for any other value."""
    flag = F.try_variant_get("__json", "$.k.x", "variant")
    return F.when(F.schema_of_variant(flag) == "BOOLEAN", F.try_variant_get(flag, "$", "boolean"))


def _complete() -> Column:
    return _typed("open_time").isNotNull() & _text("k.s").isNotNull() & _text("k.i").isNotNull()


def decode_frames(frames: DataFrame) -> DataFrame:
    """Every frame holding a kline object, closed or not, as typed candle fields.

    Missing or unconvertible fields are null. Adds ``event_time`` (outer
    ``E``), ``is_closed`` (``k.x``), ``symbol`` (``upper(trim(k.s))``),
    ``raw_symbol`` (outer ``s`` as given) and ``bar_interval`` (``k.i``).
    """
    return parse_frames(frames).where(_has_kline()).select(
        "ingest_seq",
        *[_typed(f).alias(f) for f in CANDLE_FIELDS],
        normal_symbol(_text("k.s")).alias("symbol"),
        _text("s").alias("raw_symbol"),
        _text("k.i").alias("bar_interval"),
        _text("E").try_cast("bigint").alias("event_time"),
        _closed_flag().alias("is_closed"),
    )


def closed_frames(frames: DataFrame) -> DataFrame:
    """Frames whose ``k`` object has ``x`` true, unchanged; repeated texts stay."""
    return parse_frames(frames).where(_closed_flag()).select("ingest_seq", "received_at", "value")


def closed_candles(frames: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed candle per closed frame whose ``k`` has ``t``, ``s`` and ``i``.

    Columns: the 15 candle columns (``day`` is the UTC date of open_time), then
    ``ingest_seq`` and any ``keep`` columns of the frames.
    """
    keep = keep or []
    return parse_frames(frames).where(_closed_flag() & _complete()).select(
        *[_typed(f).alias(f) for f in CANDLE_FIELDS],
        normal_symbol(_text("k.s")).alias("symbol"),
        _text("k.i").alias("bar_interval"),
        utc_day(_typed("open_time")).alias("day"),
        "ingest_seq", *keep,
    )


def frame_problems(frames: DataFrame) -> DataFrame:
    """Frames that cannot yield a candle, with ``reason`` and ``value_chars``.

    ``unparsable``: not a JSON object. ``no_kline``: no object ``k``.
    ``incomplete``: ``k`` lacks ``t``, ``s`` or ``i``, or ``t`` is not an integer.
    Unclosed frames are not problems.
    """
    reason = (
        F.when(F.col("__json").isNull(), "unparsable")
        .when(_complete(), None)
        .when(_has_kline(), "incomplete")
        .otherwise("no_kline")
    )
    return (
        parse_frames(frames).withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("ingest_seq", "received_at", "reason", F.length("value").alias("value_chars"))
    )


def problem_counts(problems: DataFrame) -> DataFrame:
    """Counts of bad frames by reason."""
    return problems.groupBy("reason").agg(F.count(F.lit(1)).alias("n_frames"))


def lateness_ms(received_at: Column, close_time: Column) -> Column:
    """Arrival delay after the bar closed: received_at - (close_time + 1), in ms."""
    return epoch_ms(received_at) - (close_time + F.lit(1))


LATE_MS = DAY_MS
STREAM_CANDLE_COLUMNS = CANDLE_COLUMNS + ["ingest_seq"]
