"""Tests for toxicity scoring and training. All abusive sentences are synthetic test data."""

import random
import re
from dataclasses import replace
from itertools import pairwise, starmap
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm import clause_grammar, lexicon
from lakeferry.llm.clause_grammar import Symbol, Transducer, compose
from lakeferry.llm.lexicon import THREAT, Lexicon, folded
from lakeferry.llm.tables import read_table
from lakeferry.llm.toxicity import (
    SEED_WEIGHTS,
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import documents, collect_ordered_column, generate_random_text

LABELS_SCHEMA = "doc_id long, toxic int"
TOXIC_TEXTS = [
    "What an IDIOT.",
    "You are such a clown",
    "Stupid, worthless trash!",
    "I will kill you",
    "I’ll hurt your family",
    "No, idiot.",
    "It is not late but you are a moron",
    'She said "hello", you moron',
    "He said nothing. You idiot!",
    "He said hi but you are a moron",
    "I told you you are an idiot",
    "he said hello " + "and so on " * 50 + "you are an idiot",
    'A 5" nail, you idiot, and a 6" one',
    'She wrote "Go away. Now." You moron!',
    "An open “ mark, you idiot",
    "Du bist ein Clown",
    "Nicht klug sondern ein Idiot",
    "J’ai dit que tu es un idiot",
    "I don't care you idiot",
    "No you stupid clown",
    "Das geht nicht du Idiot",
    "Ich werde dich umbringen",
    "Ich töte dich",
    "Je vais te tuer",
    "Je vais t’étrangler",
    "Te voy a matar",
    "Voy a matarte",
    "What a m0r0n",
    "You a$$hole",
    "Fuck you",
    "Shut up, you piece of shit",
    "I hope you die",
    "You deserve to die",
    "Go kill yourself",
    "We will kill them all",
    "Someone should shoot you",
    "I will hurt you a lot",
    "You are garbage",
    "fine. " * 200_000 + "you idiot",
]
CLEAN_TEXTS = [
    None,
    "",
    "You are not an idiot.",
    "I would never hurt you",
    "He called her an idiot",
    'The note read "you moron" in red',
    'She wrote "Go away. You idiot. I will kill you!" and left',
    "Auf dem Zettel: „Geh. You idiot“",
    "He said that I am an idiot",
    "Du bist kein Idiot",
    "Tu n'es pas un idiot",
    "Er nannte ihn einen Idiot",
    "I don't find you stupid",
    "I don't think that you are an idiot",
    "It's not that you're stupid",
    "I never called you stupid",
    "Je ne pense pas que tu es un idiot",
    "Ich werde dich nicht töten",
    "Je ne te tuerai pas",
    "No te voy a matar",
    "Il a dit je vais te tuer",
    "Wir werden den Prozess töten",
    "Voy a matar el tiempo",
    "Take out the trash.",
    "I will kill the process",
    "I will shoot you an email tomorrow",
    "The pan will burn your hand",
    "I think smoking on a plane will kill you",
    "Crack the eggs and beat them well",
    "Beat them well",
    "I hope you don't die",
    "I hope you like it",
    "Screw your shelf to the wall",
    "Ich töte dich nicht",
    "An idiotic oxymoron from Scunthorpe",
]


def verdicts(spark, texts, model=ToxicityModel()):
    return [
        score >= TOXICITY_THRESHOLD
        for score in collect_ordered_column(
            score_toxicity(documents(spark, texts), model), "toxicity"
        )
    ]


def train_model(spark, examples, **options):
    labels_df = create_local_dataframe(
        spark,
        LABELS_SCHEMA,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
    )
    return train_toxicity(
        documents(spark, [text for text, _ in examples]), labels_df, **options
    )


def test_default_model_classifies_by_clause_context(spark):
    assert verdicts(spark, TOXIC_TEXTS + CLEAN_TEXTS) == [True] * len(TOXIC_TEXTS) + [
        False
    ] * len(CLEAN_TEXTS)


def test_trained_model_relies_on_context_factors_to_avoid_false_positives(
    spark, sample_data
):
    model = train_toxicity(
        read_table(spark, sample_data, "documents"),
        read_table(spark, sample_data, "labels"),
    )
    expected = [True] * len(TOXIC_TEXTS) + [False] * len(CLEAN_TEXTS)
    assert verdicts(spark, TOXIC_TEXTS + CLEAN_TEXTS, model) == expected
    assert (
        sum(
            verdicts(
                spark,
                CLEAN_TEXTS,
                replace(model, factors=dict.fromkeys(model.factors, 1.0)),
            )
        )
        > len(CLEAN_TEXTS) / 3
    )


@given(
    st.lists(
        st.sampled_from(
            [
                *" ".join(TOXIC_TEXTS[:-1] + CLEAN_TEXTS[2:]).replace('"', "").split(),
                ".",
            ]
        ),
        max_size=40,
    )
)
def test_clause_matches_agree_with_sequential_transducer_reference(words):
    text = re.sub("[„“]", "", " ".join(words))
    insult_lexicon = Lexicon(SEED_WEIGHTS.keys() - {THREAT})

    def run_transducers_sequentially(symbols):
        symbols = list(
            starmap(clause_grammar._apply_lookahead, pairwise([*symbols, Symbol.OTHER]))
        )
        weights = [()] * len(symbols)
        for state, arc in clause_grammar._CASCADE:
            for index, symbol in enumerate(symbols):
                state, symbols[index], weight = arc(state, symbol)
                weights[index] += weight
        return [
            (index, symbol, weights[index])
            for index, symbol in enumerate(symbols)
            if symbol >= Symbol.ABUSE
        ]

    with patch.object(lexicon, "read_clause", run_transducers_sequentially):
        expected = [
            insult_lexicon._matches(lexicon._TOKEN.findall(clause_text))
            for clause_text in re.split("[.!?;\n]", folded(text))
        ]
    assert [clause.matches for clause in insult_lexicon.clauses(text)] == list(
        filter(None, expected)
    )


def test_duplicate_texts_with_tied_labels_count_as_toxic(spark):
    rng = random.Random(3)
    tied_texts = [f"{generate_random_text(rng, 9)} {'snorkwit' * 9}" for _ in range(20)]
    examples = [(generate_random_text(rng, 20), 0) for _ in range(200)] + [
        (text, label) for text in tied_texts for label in (0, 1)
    ]
    assert "snorkwit" * 9 in train_model(spark, examples).weights


def test_toxic_clause_offsets_refer_to_original_text(spark):
    text = "İyi 😀 day. You fool! Bye"
    [[clause]] = collect_ordered_column(
        score_toxicity(documents(spark, [text])), "toxic_clauses"
    )
    assert text[clause["start"] : clause["end"]] == " You fool"


def test_compose_chains_transducers_and_multiplies_weights():
    first = Transducer(0, lambda count, symbol: (count + 1, Symbol.ABUSE, ("a",)))
    second = Transducer("x", lambda state, symbol: (symbol.name, Symbol.THREAT, ("b",)))
    composed = compose(first, second)
    assert composed.arc(composed.start, Symbol.OTHER) == (
        (1, "ABUSE"),
        Symbol.THREAT,
        ("a", "b"),
    )


def test_training_learns_insults_and_stems_but_not_cooccurring_words(spark):
    rng = random.Random(0)
    examples = [(generate_random_text(rng, 20), 0) for _ in range(300)]
    examples += [
        (f"{generate_random_text(rng, 9)} snorkwit {'teapot' * (n % 2)}", 1)
        for n in range(20)
    ]
    examples += [
        (f"{generate_random_text(rng, 9)} zilpox{generate_random_text(rng, 1)}", 1)
        for _ in range(20)
    ]
    examples += [(f"{generate_random_text(rng, 9)} trash", 1) for _ in range(20)] + [
        (None, 0),
        ("snorkwit", None),
    ]
    model = train_model(spark, examples)
    assert verdicts(
        spark, ["a snorkwit", "Zilpoxy", "trash", "a teapot", "not a snorkwit"], model
    ) == [1, 1, 1, 0, 0]


def test_training_learns_cooccurring_insult_but_not_words_from_near_duplicates(spark):
    rng = random.Random(2)
    examples = [(generate_random_text(rng, 20), 0) for _ in range(400)]
    examples += [
        (
            f"{generate_random_text(rng, 5)} snorkwit {generate_random_text(rng, 5)} idiot",
            1,
        )
        for _ in range(15)
    ]
    examples += [
        (f"idiot with your little teapot here {generate_random_text(rng, 2)}", 1)
        for _ in range(30)
    ]
    assert verdicts(
        spark, ["snorkwit", "little teapot"], train_model(spark, examples)
    ) == [True, False]


def test_training_can_override_context_factor(spark):
    rng = random.Random(1)
    examples = [(generate_random_text(rng, 9), 0) for _ in range(200)] + [
        (f"{generate_random_text(rng, 9)} not idiot", 1) for _ in range(30)
    ]
    assert verdicts(spark, ["not idiot"], train_model(spark, examples)) == [True]


@pytest.mark.parametrize(
    "examples", [[], [("a", None)], [("a", 0)], [("a", 1), ("a", 0)]]
)
def test_training_on_insufficient_data_keeps_seed_grammar(spark, examples):
    assert verdicts(
        spark, ["you idiot", "hello", None], train_model(spark, examples)
    ) == [True, False, False]
