"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, expr, size

from lorelake.llm.queries import secret_findings
from lorelake.llm.randomness import ENCODINGS, battery, chance, detect_encoding
from lorelake.llm.secret_scan import (
    P_VALUE_THRESHOLDS,
    find_secrets,
    select_fdr_threshold,
    redact_secrets,
)
from tests.helpers import rows, values
from tests.llm.corpus import documents, create_df, prose, with_conflicting_columns

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def shaped_spans(text):
    matches = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        {"start": start, "end": end, "kind": kind}
        for start, _, end, kind in sorted(matches)
    ]


def random_tokens(encoding, length, count):
    rng = random.Random(encoding)
    return [
        "".join(rng.choices(ENCODINGS[encoding][1], k=length)) for _ in range(count)
    ]


def evaluate_token_predicate(spark, tokens, test_fn):
    token = col("token")
    return dict(
        rows(
            create_df(spark, "token string", zip(tokens)),
            token,
            test_fn(token, detect_encoding(token)),
        )
    )


def test_known_secret_patterns_match_reference_regex_search(spark):
    rng = random.Random(1)
    fragments = (
        "Token api_key PASSWD ſecret = : ' \" AKIA ABCDEFG 0123abcd x 😀 é . \n".split(
            " "
        )
        + [" ", "  "]
    )
    texts = [
        None,
        "",
        "token=password: abcdefghijkl",
        "😀 secret = 'abcdefghijk",
        "secret=abcdefghijkl",
    ]
    texts += [
        "AKIA" + "B" * 13,
        "AKIA" + "B" * 14,
        "é " + "0123456789abcdef " * 20_000,
        "f" * 300_000,
    ]
    texts += ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    actual = rows(
        find_secrets(documents(spark, texts)),
        "doc_id",
        expr("filter(secrets, s -> s.kind != 'random')"),
    )
    assert actual == list(enumerate(map(shaped_spans, texts)))
    assert {span["kind"] for _, spans in actual[9:] for span in spans} == set(
        SECRET_PATTERNS
    )


@pytest.mark.parametrize(
    "encoding, length",
    [("hex", 40), ("base32", 32), ("base62", 24), ("base64url", 200)],
)
def test_random_tokens_have_roughly_uniform_p_values(spark, encoding, length):
    p_values = list(
        evaluate_token_predicate(
            spark, random_tokens(encoding, length, 1000), chance
        ).values()
    )
    assert 400 < sum(p >= 0.5 for p in p_values) < 700
    assert sum(p < P_VALUE_THRESHOLDS[0] for p in p_values) <= 15


def test_each_randomness_test_detects_its_target_pattern(spark):
    patterns = {
        "symbols": "0f7c" * 12,
        "kinds": "thequickbrownfoxjumpsoverlazydogs",
        "runs": "78695a4b3c2d1e0f" * 3,
        "serial": "0123456789abcdeffedcba9876543210",
    }
    results = evaluate_token_predicate(spark, patterns.values(), battery)
    assert all(results[token][name] < 0.001 for name, token in patterns.items())
    assert (
        results[patterns["runs"]]["symbols"] > 0.5
        and results[patterns["kinds"]]["symbols"] > 0.05
    )


def test_flags_standalone_keys_but_not_long_words(spark):
    keys = (
        random_tokens("base62", 32, 100)
        + random_tokens("base64", 40, 100)
        + random_tokens("upper_hex", 32, 100)
    )
    words = [
        prose(n, 4).replace(" ", separator)
        for n in range(150)
        for separator in ("", "-", "_", "/")
    ]
    words += [prose(n, 4).title().replace(" ", "") for n in range(300)] + [
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT"
    ]
    docs_df = documents(spark, [f"see {token} there" for token in keys + words])
    flagged_ids = values(
        find_secrets(docs_df).filter("array_contains(secrets.kind, 'random')"), "doc_id"
    )
    true_positives = sum(doc_id < len(keys) for doc_id in flagged_ids)
    assert true_positives >= 0.95 * len(keys) and true_positives >= 0.95 * len(
        flagged_ids
    )


def test_redacts_short_keys_and_keys_embedded_in_longer_tokens(spark):
    def hyphenate(key):
        return "-".join(key[offset : offset + 5] for offset in range(0, len(key), 5))

    long_keys = random_tokens("base62", 32, 100)
    case_groups = [
        [("use ", key) for key in random_tokens("base62", 16, 100)],
        [("use ", key) for key in random_tokens("base36", 19, 100)],
        [
            ("😀 https://hooks.example.org/services/incoming-messages/", key)
            for key in long_keys
        ],
        [("production_deployment_key_", key) for key in long_keys],
        [
            ("licence ", hyphenate(key))
            for key in random_tokens("upper_base36", 27, 100)
        ],
    ]
    non_secrets = [
        "call +1-555-0142-7731",
        "at 1741046400000",
        "annual-report-2024-final",
        "/usr/share/documentation",
    ]
    texts = [f"{prefix}{key} now" for cases in case_groups for prefix, key in cases]
    redacted = [
        text
        for _, text in rows(
            redact_secrets(documents(spark, texts + non_secrets)), "doc_id", "text"
        )
    ]
    assert redacted[len(texts) :] == non_secrets
    for group_index, cases in enumerate(case_groups):
        remainders = (
            text.removesuffix("[SECRET] now") for text in redacted[100 * group_index :]
        )
        assert (
            sum(
                prefix.startswith(remainder)
                for (prefix, _), remainder in zip(cases, remainders)
            )
            >= 95
        )


def test_fdr_threshold_increases_with_excess_low_p_values():
    uniform = {
        low: round(10_000 * (high - low))
        for low, high in zip(P_VALUE_THRESHOLDS, [*P_VALUE_THRESHOLDS[1:], 1])
    }
    assert (
        select_fdr_threshold(uniform, 0.05)
        == select_fdr_threshold({0.01: 1}, 0.05)
        == P_VALUE_THRESHOLDS[0]
    )
    assert select_fdr_threshold(uniform | {0.002: 3_000, 0.01: 2_000}, 0.05) == 0.02
    assert select_fdr_threshold({0.001: 500, 0.05: 40}, 0.05) == 0.1


def test_redaction_merges_overlapping_findings_and_preserves_other_content(spark):
    key = "9f86d081884c7d659a2feaa0c55ad015"
    long_text = prose(1, 50_000)
    cases = [
        (f"😀 token = '{key}' and {key}", "😀 [SECRET]' and [SECRET]"),
        (f"{key} {long_text} {key}.", f"[SECRET] {long_text} [SECRET]."),
        *[("nothing here", "nothing here")] * 2,
        ("", ""),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [before for before, _ in cases], [0, 1, 2, 2, 3, None])
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns and set(
        values(redacted_df, "secrets")
    ) == {"mine"}
    assert [text for _, text in rows(redacted_df, "doc_id", "text")] == [
        after for _, after in [cases[-1], *cases[:-1]]
    ]
    assert values(find_secrets(docs_df), size("secrets")) == [0, 0, 0, 0, 4, 5]


def test_secret_findings_counts_and_digests_match_reference(spark, small):
    def summarize(text):
        spans = shaped_spans(text)
        serialized = ",".join(
            f"{span['kind']}:{span['start']}:{span['end']}" for span in spans
        )
        return (
            *(serialized.count(kind) for kind in SECRET_PATTERNS),
            hashlib.sha256(serialized.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *summarize(text))
        for doc_id, text in rows(small.as_stored("documents"), "doc_id", "text")
    ]
    assert rows(secret_findings(spark, small.data_dir).drop("spans")) == expected


def test_empty_input_returns_no_findings(spark):
    assert (
        rows(find_secrets(documents(spark, [])))
        == rows(redact_secrets(documents(spark, [])))
        == []
    )


def test_redacts_every_key_in_long_listing(spark):
    # The keys are synthetic test data.
    listing = "".join(f"file {n}: {n:016x}\n" for n in range(30_000))
    redacted_df = redact_secrets(documents(spark, [listing]), mask="*")
    assert rows(redacted_df, "text") == [
        ("".join(f"file {n}: *\n" for n in range(30_000)),)
    ]
