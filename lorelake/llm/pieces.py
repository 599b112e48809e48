"""Pre-tokenization: split texts into separately encoded pieces, using Unicode 16 character classes.

Token ids must stay stable when the ``regex`` module updates its Unicode tables. Characters assigned
after version 16 are therefore treated as unassigned, which matches tiktoken's behaviour.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# The letters, marks and numbers that Unicode has assigned since version 16.
_NEWER_LETTERS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f"
    "\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011df1\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff3"
    "\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191"
    "\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5"
    "\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e"
    "\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)
_NEWER_MARKS = (
    "\u05c8-\u05c9\u0b53-\u0b54\u1acf-\u1af0\U00010ecb-\U00010ecf\U00010ef0-\U00010efb\U00011b60-\U00011b67"
    "\U00011df0\U0001d127-\U0001d128\U0001d250-\U0001d252\U0001d25b-\U0001d25c\U0001d25f\U0001d280-\U0001d281"
    "\U0001e6e3\U0001e6e6\U0001e6ee-\U0001e6ef\U0001e6f5"
)
_NEWER_NUMBERS = "\U00011de0-\U00011de9\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ff4-\U00016ff6"

_NEWER = regex.compile(f"[{_NEWER_LETTERS}{_NEWER_MARKS}{_NEWER_NUMBERS}]")
_NONCHARACTER = "\uffff"


def split_texts(texts: pa.Array, pattern: regex.Pattern) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each text. Texts must not be null."""
    for text, has_newer_chars in zip(
        texts.to_pylist(), pc.match_substring_regex(texts, _NEWER.pattern).to_pylist()
    ):
        if has_newer_chars:
            yield [
                text[slice(*match.span())]
                for match in pattern.finditer(_NEWER.sub(_NONCHARACTER, text))
            ]
        else:
            yield pattern.findall(text, concurrent=False)
