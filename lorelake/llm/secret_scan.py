"""Detect and redact secrets using known patterns and randomness tests.

Every token or token part that is long enough to be a key is scored with the tests in :mod:`randomness`.
Some ordinary tokens pass by chance, especially short ones, so a p-value threshold is calibrated on the
corpus for each encoding and length bucket to control the false discovery rate.
Detection and redaction use only DataFrame expressions.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    explode,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from lorelake.functions.arrays import let, running_totals
from lorelake.functions.text import null_to_empty
from lorelake.llm.columns import slice_by_index, with_struct_fields
from lorelake.llm.randomness import MIN_KEY_BITS, capacity_bits, chance, detect_encoding

# Known patterns: a value assigned to a credential-like name, a cloud access key, and a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_STRING_PATTERN = "[0-9a-f]{16,}"

# A token is a sequence of encoding characters long enough for a key in the widest encoding. Plain words (one case
# after the first letter) are excluded: they are too unlikely as random strings to meet any threshold.
_SYMBOL = "[A-Za-z0-9+/_-]"
_SHORTEST = math.ceil(MIN_KEY_BITS / 6)
TOKEN_PATTERN = f"(?<!{_SYMBOL})(?={_SYMBOL}{{{_SHORTEST}}})(?![A-Za-z](?:[a-z]++|[A-Z]++)(?!{_SYMBOL})){_SYMBOL}++"

# Keys embedded in a token: hyphen-separated groups of equal length, or a segment of a path or identifier.
_HYPHENATED_KEY_PATTERNS = (
    f"[A-Za-z0-9]{{{n}}}(?:-[A-Za-z0-9]{{{n}}}\\b){{2,}}+(?:-[A-Za-z0-9]{{1,{n}}}\\b)?"
    for n in range(4, 9)
)
TOKEN_PART_PATTERN = f"(?<![A-Za-z0-9+])(?:{'|'.join(_HYPHENATED_KEY_PATTERNS)}|[A-Za-z0-9+]{{{_SHORTEST},}}+)"

SECRET_KINDS = ("assign", "access", "hex", "random")
MASK = "[SECRET]"

# Candidate thresholds. A token with a p-value below the lowest is never classified as random.
P_VALUE_THRESHOLDS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.05, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column with the ``start``, ``end`` and ``kind`` of each finding.

    Findings are sorted by start offset, then in ``SECRET_KINDS`` order. Offsets are zero-based code
    point positions, and ends are exclusive. An assignment's span includes the variable name.
    Findings of the same kind never overlap; those of different kinds may.

    Null and empty texts have no findings, and long texts are not truncated. Duplicate rows get the
    same findings. An existing ``secrets`` column is replaced. Empty input returns an empty DataFrame.
    """
    thresholds = calibrate_thresholds(docs, false_discovery_rate, text)
    return with_struct_fields(
        docs,
        struct(find_secret_spans(null_to_empty(text), thresholds).alias("secrets")),
    )


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    text: str = "text",
    mask: str = MASK,
) -> DataFrame:
    """Replace each span detected by :func:`find_secrets` with ``mask``, merging overlapping spans.

    No rows are dropped. Null texts, texts without findings and all other columns are unchanged.
    """
    spans = find_secret_spans(
        null_to_empty(text), calibrate_thresholds(docs, false_discovery_rate, text)
    )
    masked = let(
        spans,
        lambda s: when(size(s) > 0, _mask_spans(docs[text], s, mask)).otherwise(
            docs[text]
        ),
    )
    return with_struct_fields(docs, struct(masked.alias(text)))


def calibrate_thresholds(
    docs: DataFrame, false_discovery_rate: float, text: str = "text"
) -> dict[str, float]:
    """Return the p-value threshold for each stratum (encoding and length bucket) in the corpus.

    Tokens are deduplicated, so a frequently repeated token can't skew a threshold. Only a histogram
    is collected to the driver, with at most one row per encoding, length bucket and threshold.
    """
    token = col("token")
    tokens = docs.select(
        explode(regexp_extract_all(text, lit(TOKEN_PATTERN), 0)).alias("token")
    )
    parts = transform(
        regexp_extract_all(token, lit(TOKEN_PART_PATTERN), 0), _remove_hyphens
    )
    tokens = tokens.select(explode(array_union(array(token), parts)).alias("token"))
    scored = tokens.select(
        xxhash64(token).alias("identity"), inline(array(_score_token(token)))
    )
    p_bin = coalesce(
        *(when(col("p") >= t, t) for t in reversed(P_VALUE_THRESHOLDS))
    ).alias("bar")
    histogram = (
        scored.filter(col("p") >= P_VALUE_THRESHOLDS[0])
        .groupBy("stratum", p_bin)
        .agg(count_distinct("identity"))
    )

    strata = defaultdict(Counter)
    for stratum, threshold, count in histogram.collect():
        strata[stratum][threshold] = count
    return {
        stratum: select_fdr_threshold(counts, false_discovery_rate)
        for stratum, counts in strata.items()
    }


def select_fdr_threshold(
    counts: Mapping[float, int], false_discovery_rate: float
) -> float:
    """Return the lowest p-value threshold that satisfies the target false discovery rate.

    ``counts`` maps each threshold to the number of tokens that meet it but not the next one.
    Random tokens have uniform p-values and ordinary tokens have low ones, so the count above the highest
    threshold gives an estimate of the number of random tokens (Storey, 2002). Any excess of passing
    tokens, beyond one standard error, is counted as false discoveries.
    """
    n_random = counts.get(P_VALUE_THRESHOLDS[-1], 0) / (1 - P_VALUE_THRESHOLDS[-1])

    def satisfies_fdr(threshold: float) -> bool:
        n_passing = sum(count for p_bin, count in counts.items() if p_bin >= threshold)
        return (
            n_passing - math.sqrt(n_passing) - n_random * (1 - threshold)
            <= false_discovery_rate * n_passing
        )

    return next(filter(satisfies_fdr, P_VALUE_THRESHOLDS))


def find_secret_spans(text: Column, thresholds: Mapping[str, float]) -> Column:
    """Return the secret spans in a text, using the thresholds from :func:`calibrate_thresholds`.

    A stratum missing from ``thresholds`` falls back to the lowest candidate threshold.
    """
    lookup = create_map(
        *(lit(item) for entry in thresholds.items() for item in entry)
    ).cast("map<string,double>")

    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match, ASSIGNMENT_PATTERN, 2)) >= MIN_ASSIGNED_LENGTH
        )

    def meets_threshold(score: Column) -> Column:
        return score["p"] >= coalesce(
            try_element_at(lookup, score["stratum"]), lit(P_VALUE_THRESHOLDS[0])
        )

    def is_random(token: Column) -> Column:
        return let(_score_token(token), meets_threshold)

    def find_random_parts(token: Column, start: Column) -> Column:
        def is_random_part(part: Column) -> Column:
            return (_remove_hyphens(part) != token) & let(
                _remove_hyphens(part), is_random
            )

        return _matches(
            token, "random", TOKEN_PART_PATTERN, is_random_part, offset=start
        )

    spans = concat(
        _matches(text, "assign", ASSIGNMENT_PATTERN, meets_min_length),
        _matches(text, "access", ACCESS_KEY_PATTERN),
        _matches(text, "hex", HEX_STRING_PATTERN),
        _matches(text, "random", TOKEN_PATTERN, is_random, otherwise=find_random_parts),
    )
    return transform(sort_array(spans), lambda span: span.dropFields("rank"))


def _score_token(token: Column) -> Column:
    """Return a struct of the token's ``stratum`` (encoding and power-of-two length bucket) and p-value ``p``.

    ``p`` is null if the token is too short to be a key in its encoding, such as a telephone number.
    """

    def build_score(encoding: Column) -> Column:
        stratum = concat_ws("/", encoding, length(F.bin(length(token))))
        p = when(
            capacity_bits(token, encoding) >= MIN_KEY_BITS, chance(token, encoding)
        )
        return struct(stratum.alias("stratum"), p.alias("p"))

    return when(token.rlike(TOKEN_PATTERN), let(detect_encoding(token), build_score))


def _remove_hyphens(part: Column) -> Column:
    return replace(part, lit("-"))


def _matches(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] = isnotnull,
    otherwise: Callable[[Column, Column], Column] = lambda match, start: array(),
    offset: Column | int = 0,
) -> Column:
    """Return the spans of matches that satisfy ``predicate``, plus any that ``otherwise`` finds in the rest.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def to_spans(match: Column, end: Column) -> Column:
        start = end + offset - length(match)
        fields = {
            "start": start,
            "rank": lit(SECRET_KINDS.index(kind)),
            "end": end + offset,
            "kind": lit(kind),
        }
        full_span = struct(*(value.alias(name) for name, value in fields.items()))
        return when(predicate(match), array(full_span)).otherwise(
            otherwise(match, start)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = running_totals(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0, flatten(zip_with(matches, ends, to_spans))
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace ``spans``, which must be sorted by start, with ``mask``, merging any that overlap.

    With starts and ends sorted independently, unmasked text lies between each end and the next start.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(spans["start"], length(text))

    def extract_gaps(characters: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return when(
                start <= end,
                concat_ws("", slice_by_index(characters, start, end - start)),
            )

        return zip_with(gap_starts, gap_ends, slice_gap)

    return array_join(let(split(text, ""), extract_gaps), mask)
