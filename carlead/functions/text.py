"""Text feature columns, all built-in expressions evaluated inside generated code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A maximal run of characters that are not Unicode white space.
TOKEN_PATTERN = r"(?U)\S+"


def lowercase_strings(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every string column but those in ``keep`` in Unicode lower case; other columns unchanged, order kept."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in keep]
    lowered = {name: F.lower(F.col(name)) for name in texts}
    return df.withColumns(lowered) if lowered else df


def postal_prefix(zip_code: Column) -> Column:
    """The department code: the first two characters of the postal code, unvalidated."""
    return F.substring(zip_code, 1, 2)


def whitespace_tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters; leading, trailing and repeated spaces vanish."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def motor_type(motorization: Column) -> Column:
    """The middle token of a three-token motorisation text (``'1.5 dci 90'`` gives ``'dci'``), else NULL."""
    tokens = whitespace_tokens(motorization)
    return F.when(F.size(tokens) == 3, F.get(tokens, 1))


def normalize_options(options: Column) -> Column:
    """The option list text when it is bracketed (``[...]``), else ``'[]'``; NULL gives ``'[]'``."""
    bracketed = options.startswith("[") & options.endswith("]")
    return F.when(bracketed, options).otherwise(F.lit("[]"))


def has_options(options: Column) -> Column:
    """1 when the normalised list holds any non-white-space character between its brackets, else 0."""
    normalized = normalize_options(options)
    inner = normalized.substr(F.lit(2), F.length(normalized) - F.lit(2))
    return F.when(F.regexp_like(inner, F.lit(r"(?U)\S")), F.lit(1)).otherwise(F.lit(0))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only strips spaces)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
