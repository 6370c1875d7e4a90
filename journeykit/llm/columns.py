"""Column expressions shared by the corpus operators. All use only built-in Spark functions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(column_name), F.lit(""))


def valid_text(column_name: str = "text") -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced, so that it is safe to decode."""
    return F.make_valid_utf8(text_or_empty(column_name))


def words(text: Column) -> Column:
    """Split text into an array of words, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def int_div(value: Column, divisor: Column | int) -> Column:
    """Return the exact integer quotient of two non-negative numbers."""
    return F.call_function("div", value, F.lit(divisor))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer would otherwise inline it into the lambdas of ``func``, which run once per element.
    """
    return F.transform(F.array(value), func)[0]


def assign_fold(n_folds: int) -> Column:
    """Assign a deterministic fold from the CRC-32 of ``doc_id`` cast to a string. A null id gives a null fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def carried(df: DataFrame, exclude: Iterable[str] = ()) -> Column:
    """Pack the pass-through columns into a struct named ``carried`` to avoid name collisions with temporary columns.

    ``exclude`` names the columns that the operator is about to add. Case-insensitive matches are left out.
    """
    excluded_names = {name.lower() for name in exclude}
    quoted_names = [
        "`" + name.replace("`", "``") + "`"
        for name in df.columns
        if name.lower() not in excluded_names
    ]
    return F.struct(*quoted_names).alias("carried")
