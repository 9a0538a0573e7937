"""Credential redaction for error messages, where database clients often include full connection URLs."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "***"

# Matches a credential key (ASCII case-insensitive) and its value up to the next delimiter. Valid in Java and Python.
SECRET_PATTERN = r"(?i)(password=|pwd=|token=)[^;&) \t\r\n]+"


def redact(text: Column) -> Column:
    """Mask the value of every password or token parameter in ``text``."""
    return F.regexp_replace(text, SECRET_PATTERN, f"$1{MASK}")


def count_secrets(text: Column) -> Column:
    """Count the values that :func:`redact` would mask in ``text``."""
    return F.regexp_count(text, F.lit(SECRET_PATTERN))


def describe_error(error: BaseException, known_secrets: Iterable[str] = ()) -> str:
    """Format an error as ``Class: message`` for storage, masking known secrets and credential parameters."""
    message = f"{type(error).__name__}: {error}"
    for secret in filter(None, known_secrets):
        message = message.replace(secret, MASK)
    message = re.sub(SECRET_PATTERN, rf"\1{MASK}", message, flags=re.ASCII)
    return message.encode(errors="replace").decode()
