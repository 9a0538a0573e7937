import random

import pytest
from lakeferry.llm.url_examples import starter_urls
from lakeferry.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls, train_url_model
from lakeferry.sources.local import create_local_dataframe
from tests.llm.support import collect_ordered_column

LABELLED_URL_SCHEMA = "url string, blocked int"


def run_url_filter(spark, model, urls, rules=()):
    return filter_urls(
        create_local_dataframe(spark, "doc_id long, url string", enumerate(urls)),
        model,
        rules,
    )


@pytest.fixture(scope="module")
def blank_model(spark):
    return train_url_model(
        create_local_dataframe(
            spark, LABELLED_URL_SCHEMA, [(None, 1), ("http://a.example/", None)]
        )
    )


def test_parses_host_and_path_from_url(spark, blank_model):
    expected_by_url = {
        "HTTP://WWW.Éx.NET:80/A/b?q=/x#y": ("www.Éx.net:80", "/A/b"),
        "http://a.net?x=http://b.org/c": ("a.net", ""),
        "x://a#b/c": ("a", ""),
        "://": ("", ""),
        "a.net/en/": ("", ""),
        "http://a\nb/c\n": ("a\nb", "/c\n"),
        None: ("", ""),
        "http://a.org/" + "x" * 500_000: ("a.org", "/" + "x" * 500_000),
    }
    result_df = run_url_filter(spark, blank_model, expected_by_url)
    assert list(
        zip(
            collect_ordered_column(result_df, "host"),
            collect_ordered_column(result_df, "path"),
        )
    ) == list(expected_by_url.values())
    assert set(collect_ordered_column(result_df, "verdict")) == {ALLOW}


def test_rule_matching_agrees_with_brute_force(spark, blank_model):
    rng = random.Random(0)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("x/", k=rng.randrange(max_length)))

    rules = [
        UrlRule(*host_path, rng.choice([ALLOW, BLOCK]))
        for host_path in sorted({generate_host_and_path(2) for _ in range(12)})
    ]
    host_paths = [generate_host_and_path(4) for _ in range(500)]
    expected = []
    for host, path in host_paths:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule.name), rule.verdict, rule.name),
            default=None,
        )
        expected.append(
            (best_rule.name, best_rule.verdict) if best_rule else (None, ALLOW)
        )
    result_df = run_url_filter(
        spark, blank_model, [f"http://{host}{path}" for host, path in host_paths], rules
    )
    assert (
        list(
            zip(
                collect_ordered_column(result_df, "rule"),
                collect_ordered_column(result_df, "verdict"),
            )
        )
        == expected
    )


def test_starter_model_allows_unseen_benign_urls_and_blocks_unwanted_urls(spark):
    benign_urls = """
        github.com/apache/spark www.bbc.co.uk/sport en.wikipedia.org/wiki/Alan_Turing docs.python.org/3/library/re.html
        stackoverflow.com/questions/11227809 arxiv.org/abs/1706.03762 www.nasa.gov/missions www.spiegel.de/politik
        www.lemonde.fr/international elpais.com/cultura www.nhs.uk/conditions/flu pypi.org/project/numpy
        www.gutenberg.org/ebooks/1342 ocw.mit.edu/courses www.openstreetmap.org/about archive.org/details/texts
        www.rfc-editor.org/rfc/rfc9110 www.who.int/news-room www.asahi.com/articles www.abc.net.au/news
        developer.mozilla.org/en-US/docs/Web www.kernel.org/doc/html/latest www.gov.uk/browse/tax lwn.net/Articles
    """.split()
    # These URLs are synthetic test data.
    unwanted_urls = [
        "luckycasino.test/bonus",
        "meds.test/cheap-viagra",
        "porn-tube.test/",
        "win.test/poker-jackpot",
    ]
    result_df = run_url_filter(
        spark,
        train_url_model(starter_urls(spark)),
        [f"https://{url}" for url in benign_urls + unwanted_urls],
    )
    assert collect_ordered_column(result_df, "verdict") == [ALLOW] * len(
        benign_urls
    ) + [BLOCK] * len(unwanted_urls)


def test_block_rule_wins_tie_with_allow_rule(spark, blank_model):
    rules = [UrlRule("a.org", "/", ALLOW), UrlRule("org", "/xy", BLOCK)]
    assert collect_ordered_column(
        run_url_filter(spark, blank_model, ["http://a.org/xyz"], rules), "verdict"
    ) == [BLOCK]


def test_model_classifies_unseen_urls_by_substrings(spark):
    names = ["red", "north", "city", "my", "top", "grand", "blue", "star"]
    label_by_topic = {"casino": 1, "pills": 1, "museum": 0, "recipes": 0}
    examples = [
        (f"http://{name}-{topic}.example/{name}", label)
        for name in names
        for topic, label in label_by_topic.items()
    ]
    model = train_url_model(
        create_local_dataframe(spark, LABELLED_URL_SCHEMA, examples * 2)
    )
    unseen_urls = [
        "https://ocean-casino.test/",
        "http://shop.test/CASINO/pills",
        "https://ocean-museum.test/recipes",
    ]
    assert collect_ordered_column(
        run_url_filter(spark, model, unseen_urls), "verdict"
    ) == [BLOCK, BLOCK, ALLOW]


def test_score_is_independent_of_other_rows_in_batch(spark):
    model = train_url_model(
        create_local_dataframe(
            spark,
            LABELLED_URL_SCHEMA,
            [("http://casino.example/", 1), ("http://art.example/", 0)],
        )
    )
    batch_df = filter_urls(
        create_local_dataframe(
            spark, "url string", [[None], ["http://casino.test/"], [""]]
        ).coalesce(1),
        model,
    )
    single_row_scores = collect_ordered_column(
        run_url_filter(spark, model, ["http://casino.test/"]), "block_probability"
    )
    assert batch_df.collect()[1].block_probability == pytest.approx(
        single_row_scores[0]
    )
