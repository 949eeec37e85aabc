r"""Lossless reading and writing of delimited text files.

Every value is quoted. As in database dumps, ``\N`` represents null, and backslashes, line breaks
and NUL characters inside a value are escaped with a backslash. Each record is therefore a single
line, so unlike multi-line CSV, large files are splittable across Spark tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, replace, split, transform, when
from pyspark.sql.types import StringType, StructField, StructType

from kickabout.sources.schema import Table

MALFORMED_LINE = "malformed_line"

_BACKSLASH = "\\"
_NULL = r"\N"
_ESCAPES = {"\n": r"\n", "\r": r"\r", "\0": r"\0"}
_CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": _NULL,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write all columns of ``df`` as quoted strings to a new directory."""
    escaped_df = df.select(
        *(_escape(df[name].cast("string")).alias(name) for name in df.columns)
    )
    escaped_df.write.options(**_CSV_OPTIONS, sep=delimiter, quoteAll="true").csv(path)


def read_delimited(
    spark: SparkSession, path: str, table: Table, delimiter: str = ","
) -> DataFrame:
    """Read the columns of ``table`` as strings, ready to be cast to their declared types.

    A record with too few or too many fields is preserved verbatim in ``malformed_line``.
    """
    column_names = [*table.columns, MALFORMED_LINE]
    raw_df = (
        spark.read.schema(
            StructType([StructField(name, StringType()) for name in column_names])
        )
        .options(
            **_CSV_OPTIONS, sep=delimiter, columnNameOfCorruptRecord=MALFORMED_LINE
        )
        .csv(path)
    )
    return raw_df.withColumns({name: _unescape(raw_df[name]) for name in table.columns})


def _replace_each(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: replace(acc, lit(old), lit(replacements[old])),
        replacements,
        text,
    )


def _escape(text: Column) -> Column:
    return _replace_each(text, {_BACKSLASH: 2 * _BACKSLASH, **_ESCAPES})


def _unescape(text: Column) -> Column:
    # Split on escaped backslashes first so that "\\n" is not decoded as a line break.
    unescape_map = {escape: character for character, escape in _ESCAPES.items()}
    segments = transform(
        split(text, r"\\\\"), lambda segment: _replace_each(segment, unescape_map)
    )
    return when(text.contains(_BACKSLASH), array_join(segments, _BACKSLASH)).otherwise(
        text
    )
