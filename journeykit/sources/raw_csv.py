"""Read and parse the raw event log: headerless CSV files with five unquoted fields per line.

Lines are read as text and cast to the declared schema here. Spark's CSV reader is too lenient
for this log: it parses empty numeric fields as null, accepts non-ASCII digits and silently skips
lines containing only spaces, so some malformed lines would never be quarantined.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from journeykit.errors import MissingInputError
from journeykit.sources.files import UNLIMITED_FILE_AGE, exists

RAW_SCHEMA = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", LongType()),
        StructField("behavior_type", StringType()),
        StructField("epoch_s", LongType()),
    ]
)

GOOD = "good"
BLANK = "blank"
BAD_FIELDS = "bad_fields"
BAD_NUMBER = "bad_number"

_FIELD_PATTERNS = {LongType(): "[+-]?[0-9]++", StringType(): "[^,]*+"}
_LINE_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[field.dataType] for field in RAW_SCHEMA) + r"\z"
)
# Numbers of up to 18 digits always fit in a long, so matching lines are known to be valid without parsing.
_FAST_PATH_LINE_PATTERN = _LINE_PATTERN.replace("[0-9]++", "[0-9]{1,18}+")
_NUMERIC_FIELDS = [field.name for field in RAW_SCHEMA if field.dataType == LongType()]

# Unpacked archive layout: two partition columns, plus a lookup directory for file names too long to hex-encode.
_FILE_KEY = "file_key"
_PADDED = "padded_lines"
_NAMES = "_file_names"

# When hex-encoded, a name of this many bytes still fits the 255-byte limit on directory names.
_MAX_SPELLED_BYTES = 120


def _with_file_name(text_df: DataFrame) -> DataFrame:
    lines = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line_text"),
    )
    return lines.filter(
        (F.col("line_text") != "") | ~F.col("file_name").contains(f"/{_PADDED}=true/")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``line_text`` of every line in a file, directory tree or glob."""
    if not exists(spark, path):
        raise MissingInputError(f"there are no raw files at {path}")
    return _with_file_name(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files as they arrive in ``folder``, with the same columns as ``read_lines``."""
    return _with_file_name(
        spark.readStream.option("maxFileAge", UNLIMITED_FILE_AGE).text(
            folder, recursiveFileLookup=True
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into five typed columns and add the validation status as ``verdict``.

    The parsed values are only meaningful when ``verdict`` is ``good``. An empty behaviour type becomes null.
    """
    text = F.col("line_text")
    # Using a generator (explode) splits each line once; a plain column expression would be re-evaluated for
    # every field that a downstream filter references.
    split_lines = lines.withColumn("fields", F.explode(F.array(F.split(text, ","))))
    typed_columns = {}
    for index, field in enumerate(RAW_SCHEMA):
        value = F.get("fields", index)
        typed_columns[field.name] = F.when(value != "", value.try_cast(field.dataType))
    in_range = F.expr(" AND ".join(f"{name} IS NOT NULL" for name in _NUMERIC_FIELDS))
    validation_status = (
        F.when(text.isNull() | (text == ""), BLANK)
        .when(F.size("fields") != len(RAW_SCHEMA), BAD_FIELDS)
        .when(text.rlike(_LINE_PATTERN) & in_range, GOOD)
        .otherwise(BAD_NUMBER)
    )
    return (
        split_lines.withColumns(typed_columns)
        .withColumn("verdict", validation_status)
        .drop("fields")
    )


def is_malformed_line() -> Column:
    """Return a predicate that matches malformed parsed lines. Blank lines do not count as malformed."""
    return F.col("verdict").isin(BAD_FIELDS, BAD_NUMBER)


def select_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Filter to valid lines and select their typed columns."""
    return parsed_lines.filter(F.col("verdict") == GOOD).select(*RAW_SCHEMA.names)


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return each malformed line's file name, text and ``verdict``. Only lines that miss the fast path are parsed."""
    candidates = parse_lines(
        lines.filter(~F.col("line_text").rlike(_FAST_PATH_LINE_PATTERN))
    )
    return candidates.filter(is_malformed_line()).select(
        "file_name", "line_text", "verdict"
    )


def read_event_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw files at ``path`` as typed rows, skipping blank and malformed lines."""
    return select_valid_rows(parse_lines(read_lines(spark, path)))


def unpack_archive(lines: DataFrame, folder: str) -> None:
    """Write archived lines back to disk as CSV, with one partition directory per ``file_name``.

    Each task writes its own part files, so a large file does not have to go through a single writer.
    The partition key is the hex-encoded file name, so the write takes one pass and no shuffle. Names too
    long to encode are hashed instead, in which case a second pass writes a lookup table for them.

    Readers strip a byte-order mark (BOM) from the start of a part file. Lines that begin with one therefore
    go into separate part files, each line preceded by an empty line that ``read_lines`` filters out.
    """
    text = F.coalesce("line_text", F.lit(""))
    is_long_name = F.octet_length("file_name") > _MAX_SPELLED_BYTES
    file_key = (
        F.when(is_long_name, F.md5("file_name"))
        .otherwise(F.concat(F.lit("x"), F.hex("file_name")))
        .alias(_FILE_KEY)
    )
    has_bom = text.startswith("\ufeff")
    observation = Observation()
    output_lines = lines.observe(
        observation, F.count_if(is_long_name).alias("too_long")
    ).select(
        file_key,
        has_bom.alias(_PADDED),
        F.when(has_bom, F.concat(F.lit("\n"), text)).otherwise(text),
    )
    output_lines.write.mode("append").partitionBy(_FILE_KEY, _PADDED).text(folder)
    if observation.get["too_long"]:
        long_names = (
            lines.filter(is_long_name)
            .select("file_name")
            .distinct()
            .select(file_key, "file_name")
        )
        long_names.write.mode("append").parquet(f"{folder}/{_NAMES}")


def with_archived_names(lines: DataFrame, folder: str) -> DataFrame:
    """Replace each part file's path with the original ``file_name`` if ``folder`` is an unpacked archive."""
    keyed_lines = lines.withColumn(
        _FILE_KEY,
        F.regexp_extract("file_name", rf"/{_FILE_KEY}=(\w+)/{_PADDED}=\w+/[^/]+$", 1),
    )
    original_name = F.expr(
        f"if(startswith({_FILE_KEY}, 'x'), string(unhex(substr({_FILE_KEY}, 2))), file_name)"
    )
    if exists(lines.sparkSession, f"{folder}/{_NAMES}"):
        name_lookup = lines.sparkSession.read.schema(
            f"{_FILE_KEY} STRING, file_name STRING"
        ).parquet(f"{folder}/{_NAMES}")
        keyed_lines = keyed_lines.join(
            name_lookup.distinct().withColumnRenamed("file_name", "long_name"),
            _FILE_KEY,
            "left",
        )
        original_name = F.coalesce("long_name", original_name)
    return keyed_lines.withColumn("file_name", original_name).select(lines.columns)
