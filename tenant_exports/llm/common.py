"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenant_exports.session import run_folder

# The characters that separate words: blank, tab, LF, VT, FF and CR.
WORD_GAPS = " \t\n\x0b\x0c\r"
WORD_GAP_RUN = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then neither repeat its work nor lose it with an executor, and
    Spark knows its true size when it picks join strategies.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text (maximal runs of characters outside ``WORD_GAPS``); none for NULL."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WORD_GAPS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WORD_GAP_RUN))
