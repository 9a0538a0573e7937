"""Score text toxicity by matching clauses against a weighted finite-state grammar.

The weight of a match is its lexicon entry's weight multiplied by its context factors (see
:mod:`lakeferry.llm.clause_grammar`). Match weights are summed per clause, and clause weights per text.
The score is a noisy OR, ``1 - exp(-weight)``, rescaled to the bounds given by the label noise rates.
With the untrained model, one abusive clause is enough to flag even a long text; training learns the
strength of length normalization from the labels.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import column
from lakeferry.llm.clause_grammar import Weight
from lakeferry.llm.fitting import bounded_sample, minimize, sigmoid
from lakeferry.llm.insult_mining import mine_insults
from lakeferry.llm.lexicon import MILD_INSULTS, PLAIN_INSULTS, THREAT, Lexicon
from lakeferry.llm.tasks import add_computed_columns, materialize, text_of
from lakeferry.session import new_workspace

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# Defaults for the untrained model, also used as priors during training.
PLAIN_WEIGHT, MILD_WEIGHT = 1.5, 0.5
SEED_WEIGHTS = dict.fromkeys([*PLAIN_INSULTS, THREAT], PLAIN_WEIGHT) | dict.fromkeys(
    MILD_INSULTS, MILD_WEIGHT
)
SEED_FACTORS = {
    "aimed": 2.0,
    "piled": 2.0,
    "intended": 2.0,
    "negated": 0.03,
    "reported": 0.03,
    "literal": 0.03,
}
SEED_NOISE, SEED_DILUTION = 0.02, 0.05

_CLAUSES_TYPE = "array<struct<start: int, end: int, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters for toxicity scoring.

    ``floor`` is the score of a text with no matches, and ``ceiling`` is the asymptotic maximum.
    ``dilution`` is the length normalization exponent: a text's weight decays with its length to this power.
    """

    weights: Mapping[str, float] = field(default_factory=SEED_WEIGHTS.copy)
    factors: Mapping[str, float] = field(default_factory=SEED_FACTORS.copy)
    floor: float = SEED_NOISE
    ceiling: float = 1 - SEED_NOISE
    dilution: float = SEED_DILUTION

    def weigh(self, matches: list[tuple[str, Weight]]) -> float:
        return sum(
            self.weights[entry] * math.prod(map(self.factors.get, context))
            for entry, context in matches
        )

    def score(self, weight: float, n_chars: int) -> float:
        normalized_weight = weight * math.exp(-self.dilution * _log_length(n_chars))
        return self.floor - (self.ceiling - self.floor) * math.expm1(-normalized_weight)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = ToxicityModel(), text: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score (0 to 1) and ``toxic_clauses`` (offsets and weights) to each row without a shuffle.

    Texts are never truncated, and null or empty texts get the model's floor score. Duplicate rows are
    preserved, empty input gives empty output, and existing columns with the same names are replaced.
    """
    lexicon = Lexicon(model.weights.keys() - {THREAT})

    def score_batch(texts: pa.Array) -> dict:
        columns: dict[str, list] = {"toxicity": [], "toxic_clauses": []}
        for content in texts.to_pylist():
            clauses = [
                (start, end, model.weigh(matches))
                for start, end, matches in lexicon.clauses(content)
            ]
            columns["toxicity"].append(
                model.score(sum(weight for _, _, weight in clauses), len(content))
            )
            columns["toxic_clauses"].append(clauses)
        return columns

    return add_computed_columns(
        documents,
        text_of(text),
        f"toxicity double, toxic_clauses {_CLAUSES_TYPE}",
        score_batch,
    )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    *,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Mine corpus-specific insults and fit all weights on at most ``max_examples`` labelled documents.

    Null labels and labels with no matching document are ignored. Identical texts are deduplicated and labelled
    by majority vote, with ties counted as toxic. Returns the untrained model if there are no examples.
    """
    labels_df = labels.select(
        column(doc_id).alias("id"), column(label).cast("boolean").alias("toxic")
    ).dropna()
    sampled_labels_df = F.broadcast(bounded_sample(labels_df.distinct(), max_examples))
    examples_df = documents.select(
        column(doc_id).alias("id"), text_of(text).alias("text")
    ).join(sampled_labels_df, "id")
    examples_df = examples_df.groupBy("text").agg(
        (2 * F.count_if("toxic") >= F.count("toxic")).alias("toxic")
    )
    examples_df = materialize(
        examples_df, new_workspace(documents.sparkSession, "toxicity") / "examples"
    )
    if examples_df.isEmpty():
        return ToxicityModel()
    mined_insults = mine_insults(examples_df, known=SEED_WEIGHTS.keys())
    return _fit_weights(
        examples_df, dict.fromkeys(mined_insults, PLAIN_WEIGHT) | SEED_WEIGHTS
    )


def _log_length(n_chars: int) -> float:
    """Return the log-scaled text length, which is close to zero for a sentence or two."""
    return math.log1p(n_chars / 500)


def _fit_weights(examples_df: DataFrame, priors: dict[str, float]) -> ToxicityModel:
    """Fit MAP estimates of weights, factors, dilution and noise rates under log-normal priors around the seed values."""
    lexicon = Lexicon(priors.keys() - {THREAT})
    n_features = len(priors) + len(SEED_FACTORS)
    entry_index = dict(zip(priors, range(n_features)))
    factor_index = dict(zip(SEED_FACTORS, range(len(priors), n_features)))

    def extract_terms(text: str) -> list[tuple[list[int], int]]:
        match_counts = Counter(
            match for clause in lexicon.clauses(text) for match in clause.matches
        ).items()
        return sorted(
            ([entry_index[entry], *map(factor_index.get, context)], n)
            for (entry, context), n in match_counts
        )

    schema = "terms array<struct<factors: array<int>, n: int>>"
    terms_df = add_computed_columns(
        examples_df,
        F.col("text"),
        schema,
        lambda texts: {"terms": [*map(extract_terms, texts.to_pylist())]},
    )
    n_chars = (
        F.when(F.size("terms") > 0, F.length("text")).otherwise(0).alias("characters")
    )
    rows = sorted(terms_df.groupBy("toxic", "terms", n_chars).count().collect())
    log_lengths = np.array([_log_length(row.characters) for row in rows])
    is_toxic, sample_weights = (
        np.array([row[name] for row in rows]) for name in ("toxic", "count")
    )
    terms = [(i, term) for i, row in enumerate(rows) for term in row.terms]
    row_ids, occurrences = (
        np.array([(i, term.n) for i, term in terms], int).reshape(-1, 2).T
    )
    term_factor_pairs = [
        (i, factor) for i, (_, term) in enumerate(terms) for factor in term.factors
    ]
    term_ids, factor_ids = np.array(term_factor_pairs, int).reshape(-1, 2).T
    prior_means = np.log(
        [
            *priors.values(),
            *SEED_FACTORS.values(),
            SEED_DILUTION,
            *[SEED_NOISE / (0.5 - SEED_NOISE)] * 2,
        ]
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        length_penalty = np.exp(params[n_features]) * log_lengths[row_ids]
        term_weights = occurrences * np.exp(
            np.bincount(term_ids, params[factor_ids], len(terms)) - length_penalty
        )
        p_nontoxic = np.exp(-np.bincount(row_ids, term_weights, len(rows)))
        noise = 0.5 * sigmoid(params[-2:])
        scores = noise[0] + (1 - noise.sum()) * (1 - p_nontoxic)
        grad_score = sample_weights * np.where(is_toxic, -1 / scores, 1 / (1 - scores))
        grad_term = (grad_score * (1 - noise.sum()) * p_nontoxic)[
            row_ids
        ] * term_weights
        grad_noise = (
            np.array([grad_score @ p_nontoxic, grad_score @ (p_nontoxic - 1)])
            * noise
            * (1 - 2 * noise)
        )
        grad_factor = np.bincount(factor_ids, grad_term[term_ids], n_features)
        return (
            np.concatenate([grad_factor, [-grad_term @ length_penalty], grad_noise])
            + params
            - prior_means
        )

    fitted_params = minimize(gradient, prior_means)
    values = np.exp(fitted_params).tolist()
    noise = (0.5 * sigmoid(fitted_params[-2:])).tolist()
    factors = dict(zip(SEED_FACTORS, values[len(priors) :]))
    return ToxicityModel(
        dict(zip(priors, values)), factors, noise[0], 1 - noise[1], values[n_features]
    )
