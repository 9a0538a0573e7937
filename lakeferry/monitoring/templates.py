"""Mine log templates from free-text error messages to group failures of the same kind.

Messages are first normalized by masking obvious variables such as numbers, paths and quoted names, which
greatly reduces their cardinality. When several normalized messages (the ``shape`` column) differ in only
one token, that token is treated as a variable too. Messages are matched on a leave-one-out hash, which
avoids pairwise comparisons. The method follows Jiang, Hassan, Hamann and Flora, "An automated
approach for abstracting execution logs to execution events" (2008).
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakeferry.functions.secrets import MASK, redact
from lakeferry.monitoring.runs import error_class
from lakeferry.operators.joins import lookup
from lakeferry.operators.watermark import count_rows
from lakeferry.session import materialize
from lakeferry.storage.ledger import TABLE_KEY_COLUMNS, deduplicate_runs
from lakeferry.storage.location import Location

WILDCARD = "<*>"

# Matches Java and Python stack frames, which identify the location of a failure rather than its type.
STACK_FRAME_PATTERN = r"""(?m)^[ \t]+(?:at\b|File "|\.\.\. \d+ more).*$"""
# Match quoted strings and tokens containing a digit or slash. Possessive quantifiers keep matching linear on long text.
QUOTED_PATTERN = r"""(?<![\p{L}\d])(?:'[^'\n]*+'|"[^"\n]*+"|`[^`\n]*+`)"""
VALUE_PATTERN = r"""(?<![^\s=;,()\[\]])[^\s=;,()\[\]\d/\\]*+[\d/\\][^\s=;,()\[\]]*+"""


def normalize_message(message: Column) -> Column:
    """Strip stack frames, replace secrets and obvious variables with wildcards, and collapse whitespace."""
    text = F.regexp_replace(redact(message), STACK_FRAME_PATTERN, "")
    text = F.replace(text, F.lit(MASK), F.lit(WILDCARD))
    text = F.regexp_replace(
        F.regexp_replace(text, QUOTED_PATTERN, WILDCARD), VALUE_PATTERN, WILDCARD
    )
    return F.array_join(F.regexp_extract_all(text, F.lit(r"\S+"), F.lit(0)), " ")


def learn_templates(
    normalized_messages: DataFrame, workspace: Location, min_variants: int = 3
) -> DataFrame:
    """Map each distinct normalized message (``shape``) to its ``template``.

    A token becomes a wildcard when at least ``min_variants`` messages differ only in that token. The first
    token names the error and is never replaced. New wildcards can enable further merges, so this iterates
    until convergence, materializing each iteration in ``workspace``.
    """
    assignments = materialize(
        normalized_messages.selectExpr("shape", "shape AS template").distinct(),
        workspace / "step-0",
    )
    for iteration in count(1):
        observation = Observation()
        updated = (
            lookup(
                assignments,
                _generalize_templates(
                    assignments.select("template").distinct(), min_variants
                ),
                ["template"],
            )
            .observe(observation, F.count("widened").alias("changes"))
            .selectExpr("shape", "coalesce(widened, template) AS template")
        )
        assignments = materialize(updated, workspace / f"step-{iteration}")
        if not observation.get["changes"]:
            break
    return assignments


def group_errors(ledger_rows: DataFrame, workspace: Location) -> DataFrame:
    """Return one row per learned template, with failure and table counts and a redacted example message."""
    message = F.col("error_message")
    failures = deduplicate_runs(ledger_rows.where(message.isNotNull()), "error_message")
    errors_by_table = failures.groupBy(
        *TABLE_KEY_COLUMNS, normalize_message(message).alias("shape")
    ).agg(
        count_rows().alias("failures"),
        F.count_if(message.rlike(STACK_FRAME_PATTERN)).alias("with_stack_trace"),
        F.min("load_timestamp").alias("first_seen"),
        F.max("load_timestamp").alias("last_seen"),
        F.min(F.struct(F.length(message), redact(message).alias("text"))).alias(
            "shortest"
        ),
    )
    errors_by_table = materialize(errors_by_table, workspace / "shapes")
    example = F.min("shortest")["text"]
    return (
        lookup(errors_by_table, learn_templates(errors_by_table, workspace), ["shape"])
        .groupBy("template")
        .agg(
            F.substring(F.sha2("template", 256), 1, 16).alias("template_id"),
            error_class(example).alias("error_class"),
            F.sum("failures").alias("failures"),
            F.count_distinct(*TABLE_KEY_COLUMNS).alias("tables_hit"),
            F.sum("with_stack_trace").alias("with_stack_trace"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            example.alias("example"),
        )
    )


def _generalize_templates(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the templates that gain wildcards in this iteration, with the generalized form in ``widened``."""
    templates = templates.select(
        "template",
        F.xxhash64("template").alias("template_key"),
        F.split("template", " ").alias("words"),
    )
    slots = _slots(templates)
    # A slot is also variable if an otherwise identical template already has a wildcard in that position.
    variable_slots = (
        slots.groupBy("position", "rest")
        .agg(
            ((count_rows() >= min_variants) | F.bool_or("is_wild")).alias("is_variable")
        )
        .where("is_variable")
    )
    new_wildcards = (
        lookup(
            slots.where("NOT is_wild"),
            variable_slots,
            ["position", "rest"],
            "left_semi",
        )
        .groupBy("template_key")
        .agg(F.collect_set("position").alias("positions"))
    )

    def mask_token(token: Column, position: Column) -> Column:
        return F.when(F.array_contains("positions", position), WILDCARD).otherwise(
            token
        )

    generalized = F.array_join(F.transform("words", mask_token), " ").alias("widened")
    return templates.join(new_wildcards, "template_key").select("template", generalized)


def _slots(templates: DataFrame) -> DataFrame:
    """Explode templates into one row per token except the first, with a leave-one-out hash in ``rest``.

    Token hashes are combined with XOR, so one token can be excluded without rehashing the others.
    """
    token_hashes = F.transform(
        "words", lambda token, position: F.xxhash64(token, position)
    )
    template_hash = F.aggregate(
        token_hashes, F.xxhash64(F.size("words")), lambda acc, x: acc.bitwiseXOR(x)
    )
    return (
        templates.withColumn("whole", template_hash)
        .select(
            "template_key", "whole", F.posexplode("words").alias("position", "word")
        )
        .where("position > 0")
        .select(
            "template_key",
            "position",
            (F.col("word") == WILDCARD).alias("is_wild"),
            F.col("whole").bitwiseXOR(F.xxhash64("word", "position")).alias("rest"),
        )
    )
