"""Recover events from malformed lines of the raw log.

A strict load quarantines a whole line for one empty category, which drops the event from its session and funnel.
Only lossless repairs are applied: no value is imputed, and a rounded or truncated number remains an error.
Each line is repaired independently, using built-in functions and no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeykit.functions.clock import DAY_SECONDS, epoch_seconds, parse_time
from journeykit.sources.raw_csv import RAW_SCHEMA

_NUMERIC_FIELDS = ("user_id", "item_id", "category_id", "epoch_s")

# Nullable event fields, and the tokens that exporters use for a missing value.
_OPTIONAL_FIELDS = ("item_id", "category_id")
_NULL_TOKENS = ("", "NaN", "nan", "NULL", "null", "None", "\\N")

# Line-level repairs as (pattern, replacement) pairs, applied in order.
_LINE_REPAIRS = {
    "byte_order_mark": ("\\A\ufeff", ""),
    "separator": (
        r"\A([^,;|\t]*+)([;|\t])([^,;|\t]*+)\2([^,;|\t]*+)\2([^,;|\t]*+)\2([^,;|\t]*+)\z",
        "$1,$3,$4,$5,$6",
    ),
    "trailing_comma": (r"\A((?:[^,]*+,){4}[^,]++),\z", "$1"),
}

# Two records with no newline between them: the first one's ten-digit timestamp runs into the second one's user ID.
_CONCATENATED_RECORDS_PATTERN = (
    r"\A((?:[^,]*+,){4}([0-9]{10}))([0-9]++,(?:[^,]*+,){3}([0-9]{10}))\z"
)

# If the two timestamps are further apart, the first may not have had ten digits, so the split is unreliable.
_MAX_CONCATENATED_GAP_SECONDS = 30 * DAY_SECONDS

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"

# An integer exported from a float column. With more than 15 digits, it may have lost precision.
_WHOLE_DECIMAL_PATTERN = r"\A([+-]?[0-9]{1,15})\.0++\z"


def salvage_lines(lines: DataFrame) -> DataFrame:
    """Parse and repair ``(file_name, line_text)`` lines, returning one row per record (two for a concatenated line).

    Each row also has its 1-based ``record_no`` within the line, the five typed fields, ``repairs``
    and ``fault``. A recovered record has a null fault and lists the repairs applied, joined by ``+``:

    * ``byte_order_mark``, ``trailing_comma``: the character was removed.
    * ``separator``: all fields were delimited by semicolons, by pipes or by tabs.
    * ``glued``: the line contained two concatenated records.
    * ``padding``: a number had leading or trailing spaces.
    * ``whole_decimal``: an integer was formatted like ``4417.0``.
    * ``text_time``: the timestamp was ``YYYY-MM-DD HH:MM:SS``, which is parsed as UTC.
    * ``missing_id``: the item or category ID was missing and is set to null.

    An unrecoverable record has null fields and repairs, and its first fault: ``header``, ``field_count``, or the
    name of the field that cannot be parsed. Null lines are treated as empty, and duplicate lines are kept.
    """
    records = _split_records(lines)
    raw = {name: F.get("fields", index) for index, name in enumerate(RAW_SCHEMA.names)}
    trimmed = {name: F.trim(raw[name]) for name in _NUMERIC_FIELDS}
    is_missing = {
        name: trimmed[name].isin(*_NULL_TOKENS) & F.lit(name in _OPTIONAL_FIELDS)
        for name in _NUMERIC_FIELDS
    }
    parsed_epoch_s = epoch_seconds(parse_time(trimmed["epoch_s"]))

    values = {name: _parse_long(trimmed[name]) for name in _NUMERIC_FIELDS}
    values["epoch_s"] = F.coalesce(values["epoch_s"], parsed_epoch_s)
    values["behavior_type"] = F.nullif(raw["behavior_type"], F.lit(""))
    field_repairs = {
        "padding": [trimmed[name] != raw[name] for name in _NUMERIC_FIELDS],
        "whole_decimal": [
            trimmed[name].rlike(_WHOLE_DECIMAL_PATTERN) for name in _NUMERIC_FIELDS
        ],
        "text_time": [parsed_epoch_s.isNotNull()],
        "missing_id": list(is_missing.values()),
    }
    repair_labels = (
        F.when(F.array_contains(F.array(*conditions), True), name)
        for name, conditions in field_repairs.items()
    )
    fault = F.coalesce(
        F.when(trimmed["user_id"] == "user_id", "header"),
        F.when(F.size("fields") != len(RAW_SCHEMA), "field_count"),
        *(
            F.when(F.col(name).isNull() & ~is_missing[name], name)
            for name in _NUMERIC_FIELDS
        ),
    )
    validated = records.withColumns(
        {**values, "repairs": F.concat_ws("+", "repairs", *repair_labels)}
    ).withColumn("fault", fault)
    recovered_cols = (
        F.when(F.col("fault").isNull(), F.col(name)).alias(name)
        for name in (*RAW_SCHEMA.names, "repairs")
    )
    return validated.select(
        "file_name", "line_text", "record_no", *recovered_cols, "fault"
    )


def select_recovered_events(records: DataFrame) -> DataFrame:
    """Return the typed fields, file name and repairs of the records that ``salvage_lines`` recovered."""
    return records.filter(F.col("fault").isNull()).select(
        *RAW_SCHEMA.names, "file_name", "repairs"
    )


def build_corruption_report(records: DataFrame) -> DataFrame:
    """Count records and recovered purchases per file and ``damage`` (repairs or fault), with each group's share of the file's records."""
    corruption_type = F.coalesce("fault", "repairs").alias("damage")
    counts = records.groupBy(
        "file_name", corruption_type, F.col("fault").isNull().alias("saved")
    ).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("behavior_type") == "buy").alias("n_buys_saved"),
    )
    return counts.withColumn(
        "share_of_damage",
        F.expr("n_records / sum(n_records) OVER (PARTITION BY file_name)"),
    )


def _split_records(lines: DataFrame) -> DataFrame:
    """Split lines into records, returning each record's ``fields`` and the line-level ``repairs`` applied."""
    text = F.col("text")
    repaired = lines.selectExpr(
        "file_name",
        "line_text",
        "coalesce(line_text, '') AS text",
        "array() AS repairs",
    )
    for name, (pattern, replacement) in _LINE_REPAIRS.items():
        repaired = repaired.withColumns(
            {
                "repairs": _append_repair(name, text.rlike(pattern)),
                "text": F.regexp_replace(text, pattern, replacement),
            }
        )
    first, first_time, second, second_time = (
        F.regexp_extract(text, _CONCATENATED_RECORDS_PATTERN, group)
        for group in range(1, 5)
    )
    is_concatenated = (
        F.abs(first_time.try_cast("long") - second_time.try_cast("long"))
        <= _MAX_CONCATENATED_GAP_SECONDS
    )
    record_texts = F.when(is_concatenated, F.array(first, second)).otherwise(
        F.array(text)
    )
    fields = F.posexplode(
        F.transform(record_texts, lambda record: F.split(record, ","))
    ).alias("place", "fields")
    records = repaired.select(
        "file_name",
        "line_text",
        _append_repair("glued", is_concatenated).alias("repairs"),
        fields,
    )
    return records.withColumn("record_no", F.col("place") + 1)


def _append_repair(repair_name: str, is_applied: Column) -> Column:
    return F.concat("repairs", F.array(F.when(is_applied, repair_name)))


def _parse_long(text: Column) -> Column:
    digits = F.regexp_replace(text, _WHOLE_DECIMAL_PATTERN, "$1")
    return F.when(digits.rlike(_INTEGER_PATTERN), digits.try_cast("long"))
