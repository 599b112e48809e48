import random
import re
from collections import Counter

import pytest

from lorelake.llm.columns import extract_host
from lorelake.llm.quality import PRIOR_STRENGTH, fit_beta_prior, evaluate_quality
from tests.helpers import rows, values
from tests.llm.corpus import (
    documents,
    create_df,
    prose,
    with_conflicting_columns,
    split_words,
)

SIGNAL_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_quality_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "😀 ",
        "#|",
        "\x1c",
    ]
    texts = [
        None,
        "",
        " \n\t",
        "a a a a a",
        "a a a a a a",
        "x\nx\r\nx\n \n \n",
        prose(1, 100_000) + " " + prose(1, 9),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(300)]
    result_df = evaluate_quality(documents(spark, texts), carry=["doc_id"]).documents()
    assert rows(result_df, "doc_id", *SIGNAL_COLUMNS) == [
        (doc_id, *compute_quality_signals(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_violations_and_accepts_boundary_values(spark):
    phrase = prose("run", 5)
    cases = {
        prose(1, 10): [],
        prose(1, 9): ["too_short"],
        f"{phrase} {prose(2, 40)} {phrase}": [],
        f"{phrase} {prose(2, 39)} {phrase}": ["repetitive"],
        prose(3, 20) + "####": [],
        prose(3, 20) + "#####": ["many_symbols"],
        prose(4, 30) + "\nhome" * 4: ["duplicate_lines"],
        " ".join("abcdefghijkl"): ["odd_word_length"],
    }
    result_df = evaluate_quality(
        documents(spark, list(cases), sources=[None] * len(cases))
    ).documents()
    assert rows(result_df, "text", "failed_rules", "kept") == sorted(
        (text, failures, not failures) for text, failures in cases.items()
    )


def test_blocks_failing_host_only_with_sufficient_sample_size(spark, as_if_large):
    pages = [
        (f"https://site{n % 10}.example/{n}", prose(n, 30 if n % 13 else 3))
        for n in range(400)
    ]
    pages += [
        (f"http://WWW.Spam.example/{n}", prose(n, 30 if n < 20 else 3))
        for n in range(200)
    ]
    pages += [
        (f"http://unlucky.example/{n}", prose(n, 30 if n < 1 else 3)) for n in range(3)
    ]
    report = evaluate_quality(
        create_df(spark, "url string, text string", pages), host=extract_host("url")
    )

    host_stats = {
        host: stats
        for host, *stats in rows(
            report.hosts, "host", "n_too_short", "host_failure_rate"
        )
    }
    assert values(report.hosts.filter("host_blocked"), "host") == ["spam.example"]
    assert host_stats["spam.example"] == [
        180,
        pytest.approx((180 + report.prior[0]) / (200 + sum(report.prior))),
    ]
    assert host_stats["unlucky.example"][1] < 0.5
    assert rows(report.kept()) == sorted(
        page for page in pages if "Spam" not in page[0] and page[1].count(" ") > 9
    )


def test_beta_prior_recovers_host_failure_rate_distribution():
    rng = random.Random(1)
    rates = [rng.binomialvariate(50, rng.betavariate(2, 8)) / 50 for _ in range(20_000)]
    mean = sum(rates) / len(rates)
    variance = sum((rate - mean) ** 2 for rate in rates) / len(rates)
    assert fit_beta_prior(mean, variance, 1 / 50) == pytest.approx((2, 8), rel=0.05)
    assert sum(fit_beta_prior(0.1, 0.0, 0.01)) == pytest.approx(PRIOR_STRENGTH[1])
    assert (
        sum(fit_beta_prior(None, None, None))
        == sum(fit_beta_prior(0.0, 0.0, 1.0))
        == PRIOR_STRENGTH[0]
    )


def test_edge_case_rows_and_conflicting_columns_pass_through(spark):
    valid_text = prose(1, 20)
    docs = with_conflicting_columns(
        documents(
            spark,
            [valid_text, valid_text, valid_text, None],
            [1, 1, None, 2],
            ["a", "a", None, None],
        )
    )
    report = evaluate_quality(docs)
    assert report.kept().columns == docs.columns
    assert rows(report.kept(), "doc_id", "kept", "host") == [
        (n, "mine", "mine") for n in (None, 1, 1)
    ]
    assert rows(report.documents(), "doc_id", "kept") == [
        (None, True),
        (1, True),
        (1, True),
        (2, False),
    ]


def test_empty_input_returns_empty_report(spark):
    report = evaluate_quality(documents(spark, []))
    assert rows(report.documents()) == rows(report.kept()) == rows(report.hosts) == []
