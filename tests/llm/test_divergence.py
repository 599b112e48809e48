"""Test the source divergence audit against a dense reference implementation, using synthetic texts."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from lorelake.llm import divergence
from lorelake.llm.divergence import SourceProfiles, profile_sources
from tests.helpers import rows
from tests.llm.corpus import documents, create_df, prose, with_conflicting_columns


def smoothed_term_probabilities(counts: Counter, vocab) -> dict[str, int]:
    total = sum(counts[term] + 1 for term in vocab)
    return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocab}


def reference_divergence_audit(langs, sources, texts, top_k) -> list[tuple]:
    counts, doc_freqs, report = {}, Counter(), []
    for lang, source, text in zip(langs, sources, texts):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(
            terms
        )
        doc_freqs.update((lang or "", term) for term in set(terms))
    for lang, by_source in counts.items():
        vocab = [
            term
            for (term_lang, term), n in doc_freqs.items()
            if term_lang == lang and n >= 3
        ]
        probs = {
            source: smoothed_term_probabilities(term_counts, vocab)
            for source, term_counts in by_source.items()
        }
        pooled = smoothed_term_probabilities(sum(by_source.values(), Counter()), vocab)
        for source, p in probs.items():
            pairs = {
                o: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for o, q in probs.items()
                if o != source
            }
            terms = {
                t: (p[t] - pooled[t]) ** 2 // pooled[t]
                for t in vocab
                if by_source[source][t] and p[t] > pooled[t]
            }
            for section, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_k),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                report += [
                    (lang, source, section, *item, rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(report)


@pytest.mark.parametrize("sources_per_tile, terms_per_tile", [(32, 30_000), (2, 25)])
def test_report_matches_brute_force_for_any_tile_size(
    spark, monkeypatch, sources_per_tile, terms_per_tile
):
    monkeypatch.setattr(divergence, "SOURCES_PER_TILE", sources_per_tile)
    monkeypatch.setattr(divergence, "TERMS_PER_TILE", terms_per_tile)
    rng = random.Random(2)
    syllables = ["a", "B", "é", "É", "\xa0", "\x85", "1", "_", "😀", "ｚ", "\x1c"]
    texts = [prose(seed, rng.randint(0, 60), syllables) for seed in range(150)]
    texts += [None, "", texts[0], texts[0], "ab " * 50_000]
    langs = [rng.choice(["en", "en", "", None]) for _ in texts]
    sources = [
        rng.choice(["hot", "hot", "hot", "b", "c", "Ä", "", None]) for _ in texts
    ]
    edge_cases = [
        ("en", "mute", "123"),
        ("en", "twin", "?"),
        ("xx", "a", "one"),
        ("xx", "b", None),
        *[("yy", "a", "z")] * 3,
    ]
    langs, sources, texts = zip(*zip(langs, sources, texts), *edge_cases)

    df = with_conflicting_columns(
        documents(spark, texts, sources=sources, langs=langs)
    ).withColumn("term", lit(1))
    assert rows(
        profile_sources(df.repartition(3)).report(top=7)
    ) == reference_divergence_audit(langs, sources, texts, 7)


def test_results_are_exact_when_count_products_exceed_64_bits(spark):
    a, b = 3 * 10**13 + 1, 10**10 + 7
    counts = [
        ("en", "s", "x", a, a + b),
        ("en", "t", "x", b, a + b),
        ("en", "t", "y", a, a),
    ]
    profiles = SourceProfiles(
        create_df(
            spark,
            "lang string, source string, term string, count bigint, lang_count bigint",
            counts,
        ),
        create_df(
            spark,
            "lang string, source string, total bigint, lang_total bigint, vocabulary bigint",
            [("en", "s", a, 2 * a + b, 2), ("en", "t", a + b, 2 * a + b, 2)],
        ),
    )
    divergence.ship_library(spark)
    s = smoothed_term_probabilities(Counter(x=a), "xy")
    t = smoothed_term_probabilities(Counter(x=b, y=a), "xy")
    expected = [
        sum((p[term] - q[term]) ** 2 // q[term] for term in "xy")
        for p, q in ((s, t), (t, s))
    ]
    assert rows(profiles.pairs(), "source", "value") == list(zip("st", expected))


def test_empty_input_returns_empty_report(spark):
    assert rows(profile_sources(documents(spark, [])).report()) == []
