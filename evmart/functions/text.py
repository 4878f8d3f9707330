"""Text handling: key lower-casing and spelling normalisation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

def _make_folder():
    """Build the folding function as a closure.

    Closures are shipped to Python workers by value, so executors need no
    copy of this package on their path.
    """
    space_run = re.compile(r"\s+")

    def fold(value: str | None) -> str | None:
        """NFC form, lower case, trimmed, inner white space runs made one space."""
        if value is None:
            return None
        return space_run.sub(" ", unicodedata.normalize("NFC", value).lower().strip())

    return fold


fold_one = _make_folder()


def lower_text(c: Column) -> Column:
    """Full Unicode lower case, nothing trimmed; used on make and model keys."""
    return F.lower(c)


def fold_spelling(c: Column) -> Column:
    """Vectorised :func:`fold_one` as a column expression.

    Spark has no Unicode normalisation function, so this is the one place text
    goes through Python (Arrow batches, not rows).  Callers apply it to
    distinct spellings only, never to every registration row.
    """
    fold = fold_one

    def fold_series(values: pd.Series) -> pd.Series:
        return values.map(fold, na_action="ignore")

    return F.pandas_udf(fold_series, StringType())(c)


def has_edge_space(c: Column) -> Column:
    """True when the text starts or ends with Unicode white space."""
    return c.rlike(r"(?U)^\s|\s\z")
