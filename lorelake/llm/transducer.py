"""Byte-pair encoding (BPE) as a finite-state transducer, plus a streaming decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of
its own bytes (Berglund and van der Merwe, 2023). A transducer can therefore scan left to right, track
hypotheses about token boundaries, and prune those with adjacent tokens that would have merged.
"""

import base64
import marshal
import math
from array import array
from collections.abc import Iterable, Sequence

import numpy as np

_Tokens = tuple[int, ...]
# A candidate tokenization: completed tokens not yet emitted, and the bytes of the current partial token.
_Hypothesis = tuple[_Tokens, bytes]

START_STATE = 0

_REPLACEMENT = "\ufffd".encode()
# The last marshal version without back references, so equal values serialize to identical bytes.
_MARSHAL_VERSION = 2


class Vocabulary:
    """A mapping from token bytes to ranks, with the merge rules derived from those ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must have a token for every byte")
        self.ranks = ranks
        self.parts = {
            rank: pair
            for token, rank in ranks.items()
            if (pair := self._last_merge(token))
        }
        if any(
            part in self.parts and part > rank
            for rank, pair in self.parts.items()
            for part in pair
        ):
            raise ValueError(
                "a token must rank behind the tokens that it is merged from"
            )

    @classmethod
    def parse(cls, lines: Iterable[str]) -> "Vocabulary":
        """Parse the lines of a ``.tiktoken`` file, each a base64-encoded token and its rank."""
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in filter(None, map(str.split, lines))
            }
        )

    def unmergeable(self) -> dict[bytes, int]:
        """Return the tokens that merging cannot produce, which can only match a whole pre-tokenized piece."""
        return {
            token: rank
            for token, rank in self.ranks.items()
            if len(token) > 1 and rank not in self.parts
        }

    def spellings(self) -> np.ndarray:
        """Return a rank-to-bytes lookup table. Unused ranks and one extra final entry map to U+FFFD."""
        table = np.full(max(self.ranks.values()) + 2, _REPLACEMENT, object)
        for token, rank in self.ranks.items():
            table[rank] = token
        return table

    def _last_merge(self, token: bytes) -> tuple[int, int] | None:
        """Return the pair of ranks in the token's final BPE merge, or None if merging cannot produce it."""
        parts = [bytes([byte]) for byte in token]
        while len(parts) > 2:
            rank, i = min(
                (self.ranks.get(parts[i] + parts[i + 1], math.inf), i)
                for i in range(len(parts) - 1)
            )
            if rank == math.inf:
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None


class Transducer:
    """A BPE transducer that is determinized lazily, as each transition is first needed.

    A state is the set of active hypotheses. A token is emitted once all of them agree on it. The
    required lookahead is bounded by the vocabulary, so encoding time is linear in the input length.

    Memory is bounded without affecting the output. Transitions are cached in a fixed-size hash table
    that overwrites on collision, and the whole cache is reset once it exceeds ``max_states``.
    """

    def __init__(
        self, vocabulary: Vocabulary, max_states: int = 200_000, table_bits: int = 21
    ):
        self._parts = vocabulary.parts
        self._max_states = max_states
        self._shift = 32 - table_bits
        self._merged = {pair: rank for rank, pair in self._parts.items()}
        self._tokens = {
            token: rank
            for token, rank in vocabulary.ranks.items()
            if len(token) == 1 or rank in self._parts
        }
        self._prefixes = {
            token[:end] for token in self._tokens for end in range(2, len(token) + 1)
        }
        # Each slot holds the packed (state, byte) key, the next state and the output offset.
        self._table = np.empty((1 << table_bits, 3), np.int32)
        self._forget()

    def feed(self, data: bytes, state: int = START_STATE) -> tuple[int, list[int]]:
        """Consume ``data`` and return the new state and emitted tokens. Only the latest state is valid."""
        emitted = []
        for byte in data:
            if self._is_full():
                (state,) = self._forget(state)
            key = state << 8 | byte
            cached_key, state, output_offset = self._table[self._slot(key)].tolist()
            if cached_key != key:
                state, output_offset = self._determinise(key)
            emitted += self._output(output_offset)
        return state, emitted

    def encode(self, data: bytes, state: int = START_STATE) -> list[int]:
        """Consume ``data`` as the end of the input and return all remaining tokens."""
        state, emitted = self.feed(data, state)
        return [*emitted, *self._output(self._endings[state])]

    def encode_rows(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the rows of a byte matrix as one batch. Return the flattened tokens and per-row token counts."""
        if self._is_full():
            self._forget()
        states = np.full(len(inputs), START_STATE)
        output_offsets = np.empty((len(inputs), inputs.shape[1] + 1), np.int32)
        for column, symbols in enumerate(inputs.T):
            keys = states.astype(np.int64) << 8 | symbols
            transitions = self._table.take(self._slot(keys), axis=0)
            if len(cache_misses := np.flatnonzero(transitions[:, 0] != keys)):
                missing_keys, inverse = np.unique(
                    keys[cache_misses], return_inverse=True
                )
                transitions[cache_misses, 1:] = np.array(
                    list(map(self._determinise, missing_keys.tolist()))
                )[inverse]
            states, output_offsets[:, column] = transitions[:, 1], transitions[:, 2]
        output_offsets[:, -1] = np.asarray(self._endings)[states]

        output_buffer = np.asarray(self._outputs)
        starts = output_offsets[output_offsets > 0]
        counts = output_buffer[starts]
        tokens = output_buffer[
            np.repeat(starts + 1 + counts - counts.cumsum(), counts)
            + np.arange(counts.sum())
        ]
        return tokens, output_buffer[output_offsets].sum(axis=1)

    def _slot(self, key):
        return (key * 0x9E3779B1 & 0xFFFFFFFF) >> self._shift

    def _is_full(self) -> bool:
        return max(len(self._guesses), len(self._outputs) // 32) > self._max_states

    def _forget(self, *retained_states: int) -> list[int]:
        """Clear all cached transitions and states except ``retained_states``, and return their new IDs."""
        hypotheses = [marshal.loads(self._guesses[state]) for state in retained_states]
        self._table[:, 0] = -1
        # Outputs are length-prefixed token sequences. States are stored serialized, using a fifth of the memory.
        self._outputs, self._endings = array("i", [0]), array("i", [0])
        self._guesses = [marshal.dumps([], _MARSHAL_VERSION)]
        self._numbers = {self._guesses[START_STATE]: START_STATE}
        return list(map(self._number, hypotheses))

    def _determinise(self, key: int) -> tuple[int, int]:
        """Compute and cache a transition. The byte extends each viable hypothesis and also starts a new token."""
        state, symbol = key >> 8, bytes([key & 0xFF])
        previous = marshal.loads(self._guesses[state])
        hypotheses = [
            (pending, extended)
            for pending, partial in previous
            if (extended := partial + symbol) in self._prefixes
        ]
        hypotheses.append((tuple(self._output(self._endings[state])), symbol))
        common_prefix = hypotheses[0][0]
        for pending, _ in hypotheses:
            while pending[: len(common_prefix)] != common_prefix:
                common_prefix = common_prefix[:-1]
        if common_prefix:
            hypotheses = [
                (pending[len(common_prefix) :], partial)
                for pending, partial in hypotheses
            ]
        transition = self._number(hypotheses), self._stored(common_prefix)
        self._table[self._slot(key)] = key, *transition
        return transition

    def _number(self, hypotheses: list[_Hypothesis]) -> int:
        serialized = marshal.dumps(hypotheses, _MARSHAL_VERSION)
        state_id = self._numbers.setdefault(serialized, len(self._guesses))
        if state_id == len(self._guesses):
            self._guesses.append(serialized)
            self._endings.append(self._stored(self._ending(hypotheses)))
        return state_id

    def _stored(self, tokens: _Tokens) -> int:
        if not tokens:
            return 0
        self._outputs.extend((len(tokens), *tokens))
        return len(self._outputs) - len(tokens) - 1

    def _output(self, offset: int) -> array:
        return self._outputs[offset + 1 : offset + 1 + self._outputs[offset]]

    def _ending(self, hypotheses: list[_Hypothesis]) -> _Tokens:
        """Return the tokens to flush at the end of the input, where exactly one hypothesis is valid."""
        for pending, partial in hypotheses:
            last_token = self._tokens.get(partial)
            if last_token is not None and (
                not pending or self._stay_apart(pending[-1], last_token)
            ):
                return *pending, last_token
        raise AssertionError("every sequence of bytes has an encoding")

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge across the token boundary takes priority, checked by undoing merges in reverse."""
        parts, rank_threshold = self._parts, math.inf
        while self._merged.get((left, right), math.inf) >= rank_threshold:
            if left in parts and (left > right or right not in parts):
                rank_threshold, left = left, parts[left][1]
            elif right in parts:
                rank_threshold, right = right + 1, parts[right][0]
            else:
                return True
        return False


class StreamDecoder:
    """An incremental token decoder that handles characters spanning multiple tokens.

    Incomplete UTF-8 sequences are buffered between calls. Invalid UTF-8 and unknown IDs decode to U+FFFD.
    """

    def __init__(self, token_bytes: np.ndarray):
        self._spellings = token_bytes
        self._unfinished = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Decode the token IDs and return the characters they complete."""
        clipped_ids = np.clip(np.asarray(ids, np.int64), -1, len(self._spellings) - 1)
        data = self._unfinished + b"".join(self._spellings[clipped_ids].tolist())

        # Any non-continuation byte resets the decoder, so the last three bytes determine its state.
        num_buffered = num_missing = 0
        for byte in data[-3:]:
            if 0xC2 <= byte <= 0xF4:
                num_buffered = 1
                num_missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and num_missing > 1:
                num_buffered = num_buffered + 1
                num_missing = num_missing - 1
            else:
                num_buffered = num_missing = 0
        self._unfinished = data[len(data) - num_buffered :]
        return data[: len(data) - num_buffered].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for a truncated character and an empty string otherwise."""
        remaining, self._unfinished = self._unfinished, b""
        return remaining.decode(errors="replace")
