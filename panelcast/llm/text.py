"""Text expressions and table readers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII white space: the characters that separate words.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
# Letters outside ASCII that lower() would change, and code points the JVM's
# tables do not know yet.
_OTHER_UPPER = r"[\p{javaUpperCase}\p{javaTitleCase}\p{Cn}&&[^\x00-\x7F]]"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def whole(column: Column | str) -> Column:
    """The whole text; a null text counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` is several times faster than ``translate`` and gives the same
    text unless it holds an upper-case letter outside ASCII.
    """
    return (F.when(text.rlike(_OTHER_UPPER), F.translate(text, UPPER, UPPER.lower()))
            .otherwise(F.lower(text)))


def fresh_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
