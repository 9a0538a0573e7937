import random
import re
from collections import Counter, defaultdict

import pytest

from lakeferry.llm import divergence
from lakeferry.llm.divergence import source_divergence
from lakeferry.llm.term_counts import count_common_terms
from lakeferry.sources.local import create_local_dataframe
from tests.support import to_multiset, collect_row_multiset

CORPUS_SCHEMA = "lang string, source string, text string"


def shares(counts, vocabulary):
    total = sum(counts[term] + 5 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}


def brute_force_divergence(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    result = []
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text),
        )
        counts[lang][source].update(terms)
        doc_freqs[lang].update(set(terms))
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        baseline = shares(sum(sources.values(), Counter()), vocabulary)
        source_shares = {
            source: shares(term_counts, vocabulary)
            for source, term_counts in sources.items()
        }
        for source, p in source_shares.items():
            distances = {
                other: sum(abs(p[term] - q[term]) for term in p)
                for other, q in source_shares.items()
                if other != source
            }
            terms = {
                term: p[term] - baseline[term]
                for term in p
                if sources[source][term] and p[term] > baseline[term]
            }
            for part, values, limit in (
                ("pair", distances, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                ]
    return to_multiset(result)


@pytest.mark.parametrize(
    "options",
    [{}, {"batch_bytes": 500, "tile_shape": (7, 3)}],
    ids=["whole", "in pieces"],
)
def test_source_divergence_matches_brute_force(spark, options):
    rng = random.Random(0)
    terms = [
        *("".join(rng.choices("abAB", k=rng.randint(1, 7))) for _ in range(120)),
        "É",
        "é",
        "😀",
        "￮",
        "a\xa0b",
    ]

    def generate_text():
        sampled_terms = rng.choices(terms, k=rng.randrange(12))
        return "".join(
            term + rng.choice([" ", " ", "\n", ", ", "-", "7", "\x00", "_"])
            for term in sampled_terms
        )

    rows = [
        (
            rng.choice(["en", "de", "", None]),
            rng.choice([*"sssstuvwé😀", "", None]),
            generate_text(),
        )
        for _ in range(400)
    ]
    rows += rows[:20] + [
        ("en", "silent", None),
        ("en", "digits", "1 2"),
        ("xx", "a", "one"),
        ("xx", "b", ""),
    ]
    rows += [("yy", "alone", "word")] * 5 + [
        ("zz", "ties", "😀 ￮ é b"),
        ("zz", "other", "c"),
    ] * 5
    result_df = source_divergence(
        create_local_dataframe(spark, CORPUS_SCHEMA, rows).repartition(3),
        min_documents=5,
        top_terms=4,
        **options,
    )
    assert collect_row_multiset(result_df) == brute_force_divergence(rows, 5, 4)


def test_document_frequency_counts_each_document_once_across_chunks(spark, folder):
    long_text = "filler " * 400_000
    texts = [
        "two, Two. two-two three-three often",
        "(two) three! often",
        f"{long_text} often 3three",
    ]
    corpus_df = create_local_dataframe(
        spark, CORPUS_SCHEMA, (("en", "s", text) for text in texts)
    )
    counts_df = count_common_terms(corpus_df.coalesce(1), 3, folder)
    assert collect_row_multiset(counts_df, "term", "count") == to_multiset(
        [("three", 4), ("often", 3)]
    )


def test_shares_are_exact_when_products_exceed_64_bits(spark, monkeypatch):
    source_counts = {
        "s": Counter(a=3 * 10**13 + 1, b=10**13),
        "t": Counter(a=10**13, b=6 * 10**13 + 7),
    }
    rows = [
        ("en", source, *item)
        for source, term_counts in source_counts.items()
        for item in term_counts.items()
    ]
    counts_df = create_local_dataframe(
        spark, "lang string, source string, term string, count long", rows
    )
    monkeypatch.setattr(divergence, "count_common_terms", lambda *args: counts_df)
    result_df = source_divergence(create_local_dataframe(spark, CORPUS_SCHEMA)).where(
        "part = 'pair'"
    )
    p, q = (shares(term_counts, "ab") for term_counts in source_counts.values())
    assert collect_row_multiset(result_df, "value") == to_multiset(
        [[sum(abs(p[term] - q[term]) for term in "ab")]] * 2
    )


def test_batching_small_partitions_preserves_document_frequency(spark, folder):
    parallelism = spark.sparkContext.defaultParallelism
    ids_df = spark.range(4 * parallelism, numPartitions=4 * parallelism)
    corpus_df = ids_df.selectExpr(
        "'en' AS lang", "'s' AS source", "concat('everywhere word', id) AS text"
    )
    counts_df = count_common_terms(corpus_df, 4 * parallelism, folder)
    assert collect_row_multiset(counts_df, "term", "count") == to_multiset(
        [("everywhere", 4 * parallelism), ("word", 4 * parallelism)]
    )
    assert (
        spark.read.parquet((folder / "chunks").path)
        .where("chunk = 'everywhere'")
        .count()
        == parallelism
    )
