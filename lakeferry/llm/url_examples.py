"""A small synthetic dataset of labelled URLs, for bootstrapping the URL filter until you have your own labels.

A hand-written list is supplemented with generated examples. Both classes sample subdomains, suffixes,
paths and filler words from the same distribution, so the topic is the only signal the model can learn.
Most examples are benign, so a URL with no known features is allowed.
"""

from __future__ import annotations

import csv
import random
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from lakeferry.sources.local import create_local_dataframe

# Gambling, drugs, adult content, tracking, spam, piracy and phishing.
BLOCKED_TOPICS = """
    casino slots jackpot poker roulette gambling free-spins sports-betting cheap-pills diet-pills viagra
    no-prescription porn xxx escort-girls adult-videos click-tracker ad-tracker bulk-spam buy-followers
    get-rich-quick payday-loans crypto-giveaway warez keygen verify-account-login""".split()
# Common words. Many are hard negatives that resemble a blocked topic or are part of one.
BENIGN_WORDS = """
    news sport weather science health pharmacy travel museum library university school council recipes garden music
    docs wiki code data cloud open free online shop store bank account login support games cards videos photos
    adult-education issue-tracker cheap-flights quick-start spin-class time-slot pillow casing jackson poke-bowl
    click-and-collect better keynote hardware sussex richmond student-loans cryptography girls-football
    nachrichten zeitung mairie journal noticias ayuntamiento""".split()
SUBDOMAINS = ["", "", "www.", "www.", "en.", "m.", "blog.", "docs.", "news.", "shop."]
DOMAIN_SUFFIXES = "com com org net edu gov io info co.uk de fr es nl jp com.au".split()
PATH_SUFFIXES = ["", "/", ".html", ".php", "/index.html", "/2024/05/17", "/48213"]


def starter_urls(spark: SparkSession, num_synthetic: int = 3000) -> DataFrame:
    """Return ``url`` and ``blocked`` (1 or 0) for the hand-written examples plus ``num_synthetic`` generated ones."""
    lines = (
        resources.files(__package__)
        .joinpath("data/starter_urls.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = [(row["url"], int(row["blocked"])) for row in csv.DictReader(lines)]
    rng = random.Random(0)
    for i in range(num_synthetic):
        topic = rng.choice(BLOCKED_TOPICS) if i % 4 == 0 else None
        rows.append((_generate_synthetic_url(rng, topic), int(topic is not None)))
    return create_local_dataframe(spark, "url string, blocked int", rows)


def _generate_synthetic_url(rng: random.Random, topic: str | None) -> str:
    def sample_word() -> str:
        pseudoword = "".join(
            rng.choice("bcdfghklmnprstvwz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )
        return rng.choice([pseudoword, rng.choice(BENIGN_WORDS)])

    host_words = [sample_word() for _ in range(rng.randint(1, 2))]
    path_words = [sample_word() for _ in range(rng.randint(0, 3))]
    if topic:
        target_words = path_words if path_words and rng.random() < 0.3 else host_words
        target_words[rng.randrange(len(target_words))] = topic
    host_prefix = rng.choice(SUBDOMAINS) + rng.choice(["", "-"]).join(host_words)
    return f"https://{host_prefix}.{rng.choice(DOMAIN_SUFFIXES)}/{'/'.join(path_words)}{rng.choice(PATH_SUFFIXES) if path_words else ''}"
