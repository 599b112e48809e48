"""Character-level word features for language identification: letter counts, script and n-grams."""

import functools
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lorelake.llm.batches import to_list_array

# The main Unicode ranges of each script. Letters outside these ranges are grouped into one "other" script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}
# Script ids: 0 for non-letters, 1 for the "other" script, then SCRIPTS in order.
SCRIPT_COUNT = 2 + len(SCRIPTS)

LONGEST_NGRAM = 4
NGRAM_BITS = 17
NGRAM_BUCKETS = 1 << NGRAM_BITS


class EncodedWords:
    """A vocabulary stored as a flat array of lowercased code points, with a zero at each word boundary."""

    def __init__(self, vocabulary: pa.Array):
        words = pc.utf8_lower(vocabulary).cast(pa.string())
        joined = pc.binary_join(to_list_array(words, [len(words)]), " ")[0].as_py()
        codes = np.frombuffer(
            f" {joined}{' ' * LONGEST_NGRAM}".encode("utf-32-le"), np.uint32
        )
        script_ids = _build_script_lookup()[codes]

        self.widths = pc.utf8_length(words).to_numpy() + 1
        self.starts = self.widths.cumsum() - self.widths
        self.letters = np.add.reduceat(script_ids > 0, self.starts)
        # For mixed-script words, use the script listed last in SCRIPTS, which is the most discriminative.
        self.script = np.maximum.reduceat(script_ids, self.starts)
        # Treat digits and punctuation as word boundaries, but keep accents and vowel signs.
        self._points = np.where(
            (script_ids > 0) | ((codes >= 0x300) & (codes < 0x2000)), codes, 0
        )

    def ngrams(self) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the hash bucket at each position, or 0 where it crosses a word boundary."""
        n_positions = int(self.widths.sum())
        shifted = [
            self._points[offset : offset + n_positions]
            for offset in range(LONGEST_NGRAM)
        ]
        hashes = np.ones(n_positions, np.uint32)
        valid = shifted[0] > 0
        for length, codes in enumerate(shifted, start=1):
            hashes = (hashes ^ hashes >> 15 ^ codes) * np.uint32(0x9E3779B1)
            if length > 1:
                valid = (
                    valid | (codes > 0)
                    if length == 2
                    else valid & (shifted[length - 2] > 0)
                )
            yield (hashes >> (32 - NGRAM_BITS)) * valid


@functools.cache
def _build_script_lookup() -> np.ndarray:
    script_ids = np.ones(sys.maxunicode + 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPTS.values(), start=2):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    return script_ids * np.char.isalpha(
        np.arange(len(script_ids), dtype=np.uint32).view("U1")
    )
