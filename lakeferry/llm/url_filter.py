"""Allow or block URLs using explicit rules, falling back to logistic regression on character n-grams."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.arrays import flatten_strings, mix64, parent_indices
from lakeferry.llm.fitting import bounded_sample, minimize, sigmoid
from lakeferry.llm.tasks import add_computed_columns, text_of
from lakeferry.sources.local import create_local_dataframe

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
FEATURE_BITS = 18

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_TYPE = "struct<length: int, verdict: string, name: string, path: string>"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: Literal["allow", "block"]

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression over hashed n-grams, with ``2 ** FEATURE_BITS`` weights regardless of training set size."""

    weights: np.ndarray
    bias: float

    def block_probabilities(self, addresses: pa.Array) -> np.ndarray:
        rows, features, values = _extract_features(addresses)
        return sigmoid(
            np.bincount(rows, self.weights[features] * values, len(addresses))
            + self.bias
        )


def extract_host(url: Column) -> Column:
    """Return the text from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty without ``://``."""
    return F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1),
        _ASCII_UPPERCASE,
        _ASCII_UPPERCASE.lower(),
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def train_url_model(
    examples: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    *,
    max_examples: int = 50_000,
    l2: float = 0.01,
) -> UrlModel:
    """Fit the model on at most ``max_examples`` rows, where ``label_col`` is true or 1 for URLs to block.

    Rows with a null URL or label are dropped, and the rest are deduplicated. With no examples, the model
    gives every URL a probability of 0.5, so all are allowed.
    """
    labelled_df = examples.where(
        column(url_col).isNotNull() & column(label_col).isNotNull()
    )
    training_df = labelled_df.select(
        _address(url_col).alias("address"),
        column(label_col).cast("boolean").alias("blocked"),
    )
    sample = bounded_sample(training_df.distinct(), max_examples).toArrow()
    labels = np.array(sample["blocked"].to_pylist(), np.float64)
    rows, features, values = _extract_features(sample["address"])
    active_features, features = np.unique(features, return_inverse=True)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        errors = (
            sigmoid(
                np.bincount(rows, params[features] * values, len(labels)) + params[-1]
            )
            - labels
        )
        return (
            np.append(
                np.bincount(features, errors[rows] * values, len(active_features)),
                errors.sum(),
            )
            + l2 * params
        )

    fitted_params = minimize(compute_gradient, np.zeros(len(active_features) + 1))
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[active_features] = fitted_params[:-1]
    return UrlModel(weights, float(fitted_params[-1]))


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[UrlRule] = (),
    url_col: str = "url",
    *,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    The longest matching rule takes precedence, and ties go to a block rule. If no rule matches, ``rule``
    is null and the URL is blocked when its probability exceeds ``threshold``. A null URL, or one without
    ``://``, has an empty host and path and is scored by the model's bias alone. URLs are never truncated.
    Duplicate rows are kept, empty input gives empty output, and existing columns with the same names are
    overwritten. No shuffle is needed unless the rules are too large for Spark to broadcast.
    """

    def score(addresses: pa.Array) -> dict:
        return {probability_col: model.block_probabilities(addresses)}

    probability_col, rule_col = (f"__{uuid.uuid4().hex}" for _ in range(2))
    scored_df = add_computed_columns(
        pages,
        _address(url_col),
        f"{probability_col} double",
        score,
        slice_bytes=1 << 18,
    )
    parsed_df = scored_df.withColumns(
        {"host": extract_host(text_of(url_col)), "path": extract_path(text_of(url_col))}
    )
    model_verdict = F.when(F.col(probability_col) > threshold, BLOCK).otherwise(ALLOW)
    output_columns = {
        "rule": F.col(rule_col)["name"],
        "verdict": F.coalesce(F.col(rule_col)["verdict"], model_verdict),
        "block_probability": F.col(probability_col),
    }
    return (
        _add_best_matching_rule(parsed_df, rules, rule_col)
        .withColumns(output_columns)
        .drop(probability_col, rule_col)
    )


def _add_best_matching_rule(
    pages: DataFrame, rules: Iterable[UrlRule], output_col: str
) -> DataFrame:
    """Add the best rule matching ``host`` and ``path``, as a struct with fields in order of precedence.

    Joins on the host suffix once per distinct domain label count in the rules, regardless of the number of rules.
    """
    rules_by_label_count: dict[int, dict[str, list[tuple]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"the rule for {rule.name} must allow or block, not {rule.verdict!r}"
            )
        rules_by_label_count[rule.host.count(".") + 1][rule.host].append(
            (len(rule.name), rule.verdict, rule.name, rule.path)
        )
    domain_col = f"{output_col}_domain"
    candidates_col = f"{output_col}_listed"
    pages = pages.withColumn(output_col, F.lit(None).cast(_RULE_TYPE))
    for label_count, rules_by_host in rules_by_label_count.items():
        rules_df = create_local_dataframe(
            pages.sparkSession,
            f"{domain_col} string, {candidates_col} array<{_RULE_TYPE}>",
            rules_by_host.items(),
        )
        pages = pages.join(
            rules_df,
            F.substring_index("host", ".", -label_count) == F.col(domain_col),
            "left",
        )
        matching_rules = F.filter(
            candidates_col, lambda rule: F.col("path").startswith(rule["path"])
        )
        pages = pages.withColumn(
            output_col, F.greatest(F.col(output_col), F.array_max(matching_rules))
        ).drop(domain_col, candidates_col)
    return pages


def _address(url_col: str) -> Column:
    """Concatenate host and path with a separator that neither can contain."""
    return F.concat_ws(
        "#", extract_host(text_of(url_col)), extract_path(text_of(url_col))
    )


def _extract_features(
    addresses: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and value of each n-gram occurrence, normalized for URL length.

    Case and punctuation are normalized, so a word has the same n-grams in a host as in a path.
    """
    content, offsets = flatten_strings(addresses)
    byte_map = np.arange(256, dtype=np.uint64)
    byte_map[[code for code in range(128) if not chr(code).isalnum()]] = ord(".")
    byte_map[ord("A") : ord("Z") + 1] += 32
    padded = np.insert(byte_map[content], offsets[:-1], ord("."))
    padded = np.insert(padded, offsets[1:] + np.arange(1, len(offsets)), ord("."))
    byte_to_row = parent_indices(np.diff(offsets) + 2)
    rows, features, ngrams = [], [], padded
    for size in range(2, max(NGRAM_SIZES) + 1):
        ngrams = (ngrams[:-1] << np.uint64(8)) | padded[size - 1 :]
        if size in NGRAM_SIZES:
            valid_starts = np.flatnonzero(
                byte_to_row[size - 1 :] == byte_to_row[: len(ngrams)]
            )
            valid_starts = valid_starts[np.diff(offsets)[byte_to_row[valid_starts]] > 1]
            rows.append(byte_to_row[valid_starts])
            features.append(
                (mix64(ngrams[valid_starts]) >> np.uint64(64 - FEATURE_BITS)).astype(
                    np.int64
                )
            )
    row_indices = np.concatenate(rows)
    return (
        row_indices,
        np.concatenate(features),
        np.bincount(row_indices)[row_indices] ** -0.5,
    )
