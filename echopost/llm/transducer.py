"""Byte-pair encoding as a finite-state transducer, and decoding as a UTF-8 state machine.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its own bytes.
A transducer can therefore hypothesize token boundaries and validate each token against the previous one. Tracking
all hypotheses at once makes it deterministic. A token is emitted once all hypotheses agree on it, which requires
a lookahead bounded by the vocabulary (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import base64
import marshal
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# End-of-piece input symbol, numbered after the 256 byte values.
_END_SYMBOL = 256
_ALPHABET_SIZE = 257

# A candidate tokenization: the tokens not yet emitted, and the prefix of the next token read so far.
_Hypothesis = tuple[tuple[int, ...], bytes]
_INITIAL_STATE: tuple[_Hypothesis, ...] = (((), b""),)

# States use the latest marshal version that serializes equal values to identical bytes.
_STATE_FORMAT = 2
_SLOTS_PER_STATE = 12

# Well-formed UTF-8 sequences, from the Unicode standard: (lead bytes, valid second bytes, sequence length).
_UTF8_FORMS = (
    (range(0xC2, 0xE0), range(0x80, 0xC0), 2),
    (range(0xE0, 0xE1), range(0xA0, 0xC0), 3),
    (range(0xE1, 0xED), range(0x80, 0xC0), 3),
    (range(0xED, 0xEE), range(0x80, 0xA0), 3),
    (range(0xEE, 0xF0), range(0x80, 0xC0), 3),
    (range(0xF0, 0xF1), range(0x90, 0xC0), 4),
    (range(0xF1, 0xF4), range(0x80, 0xC0), 4),
    (range(0xF4, 0xF5), range(0x80, 0x90), 4),
)
_UTF8_FORM_BY_LEAD_BYTE = {
    lead: (seconds, length) for leads, seconds, length in _UTF8_FORMS for lead in leads
}
_CONTINUATION_BYTES = range(0x80, 0xC0)
_REPLACEMENT_CHAR = "�"


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, and the merge pair for each multi-byte token. Lower ids merge first."""

    tokens: Mapping[int, bytes]
    merges: Mapping[int, tuple[int, int]]

    @classmethod
    def parse(cls, text: str) -> "Vocabulary":
        """Parse the contents of a ``.tiktoken`` file, where each line holds a base64 token and its rank."""
        fields = (line.split() for line in text.splitlines() if line.strip())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in fields}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary by recovering the merges from token ranks.

        Raises:
            ValueError: If a byte has no token, or a multi-byte token cannot be built from earlier merges.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        merges = {
            rank: _find_last_merge(token, ranks)
            for token, rank in ranks.items()
            if len(token) > 1
        }
        return cls({rank: token for token, rank in ranks.items()}, merges)


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [ranks.get(left + right, inf) for left, right in pairwise(parts)]
        i = pair_ranks.index(min(pair_ranks))
        if pair_ranks[i] > ranks[token]:
            raise ValueError(f"no earlier merges lead to the token {token!r}")
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]], ranks[parts[1]]


class Encoder:
    """Deterministic BPE transducer whose states and transitions are built lazily.

    Args:
        capacity: Number of states to cache, at about 300 bytes each. Once exceeded, the cache is cleared and
            rebuilt, which bounds memory use without affecting the output.
    """

    def __init__(self, vocabulary: Vocabulary, capacity: int = 160_000):
        self._merges = vocabulary.merges
        self._merged = {pair: token for token, pair in vocabulary.merges.items()}
        prefixes = {
            token[:length]: None
            for token in vocabulary.tokens.values()
            for length in range(1, len(token))
        }
        self._token_at = prefixes | {
            token: token_id for token_id, token in vocabulary.tokens.items()
        }
        self._capacity = capacity
        self._transitions = np.empty((_SLOTS_PER_STATE * capacity + 1, 3), np.int32)
        self._forget()

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece of text as token ids. Vectorized across pieces, with one table lookup per byte."""
        if len(self._states) > self._capacity:
            self._forget()
        lengths = pc.binary_length(pieces).to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8).astype(np.int16)
        symbols = np.insert(data, np.cumsum(lengths), _END_SYMBOL)
        offsets = np.append(0, np.cumsum(lengths + 1))

        output_ids = np.empty(len(symbols), np.int32)
        positions = offsets[:-1]
        states = np.zeros(len(pieces), np.int64)
        while len(positions):
            states, output_ids[positions] = self._advance(
                states * _ALPHABET_SIZE + symbols[positions]
            )
            active = symbols[positions] != _END_SYMBOL
            positions = positions[active] + 1
            states = states[active]

        tokens_by_symbol = pa.array(list(self._outputs), pa.list_(pa.int32())).take(
            output_ids
        )
        return pa.ListArray.from_arrays(
            tokens_by_symbol.offsets.take(offsets), tokens_by_symbol.values
        )

    def _forget(self) -> None:
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._outputs: dict[tuple[int, ...], int] = {}
        self._transitions.fill(-1)
        self._number(_INITIAL_STATE)

    def _advance(self, keys: np.ndarray) -> np.ndarray:
        """Return the next states and output ids, building transitions that are new or were evicted by a collision."""
        entries = self._transitions.take(keys % len(self._transitions), axis=0)
        if len(misses := np.flatnonzero(entries[:, 0] != keys)):
            missing_keys, inverse = np.unique(keys[misses], return_inverse=True)
            computed = np.array([self._build(key) for key in missing_keys.tolist()])
            (
                self._transitions[missing_keys % len(self._transitions)],
                entries[misses],
            ) = (computed, computed[inverse])
        return entries.T[1:]

    def _build(self, key: int) -> tuple[int, int, int]:
        state_id, symbol = divmod(key, _ALPHABET_SIZE)
        hypotheses = marshal.loads(self._states[state_id])
        # The last hypothesis is always the one that ends on a token boundary.
        output, next_state = (
            (hypotheses[-1][0], _INITIAL_STATE)
            if symbol == _END_SYMBOL
            else self._read(hypotheses, bytes([symbol]))
        )
        return (
            key,
            self._number(next_state),
            self._outputs.setdefault(output, len(self._outputs)),
        )

    def _number(self, hypotheses: tuple[_Hypothesis, ...]) -> int:
        state = marshal.dumps(hypotheses, _STATE_FORMAT)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _read(
        self, hypotheses: tuple[_Hypothesis, ...], byte: bytes
    ) -> tuple[tuple[int, ...], tuple[_Hypothesis, ...]]:
        """Extend each hypothesis by one byte and emit the longest common prefix of their pending tokens.

        The encoding is unique, so exactly one hypothesis can complete a token at this byte. If no later hypothesis
        can, it must be the first, whose previous token was already emitted. States therefore need not store that
        token, which keeps the state count low.
        """
        active = [
            (pending, prefix + byte)
            for pending, prefix in hypotheses
            if prefix + byte in self._token_at
        ]
        for pending, prefix in reversed(active):
            token = self._token_at[prefix]
            if token is not None and (
                not pending or self._may_follow(pending[-1], token)
            ):
                break
        common_tokens = (*pending, token)
        active.append((common_tokens, b""))
        while any(
            pending[: len(common_tokens)] != common_tokens for pending, _ in active
        ):
            common_tokens = common_tokens[:-1]
        return common_tokens, tuple(
            (pending[len(common_tokens) :], prefix) for pending, prefix in active
        )

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether two tokens can be adjacent, meaning that no merge would cross their boundary.

        Undoes both tokens' merges in reverse order and checks the boundary pair at each step.
        """
        merges = self._merges
        rank_by_pair = self._merged
        rank_limit = inf
        while rank_by_pair.get((left, right), inf) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                # Equal-rank merges apply left to right, so the one crossing the boundary takes precedence.
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False


class Decoder:
    """Incremental token-to-text decoder that buffers the bytes of an incomplete character.

    Invalid UTF-8 and out-of-vocabulary ids are replaced with U+FFFD.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._pending = b""
        self._whole: dict[int, str] = {}

    def feed(self, token_ids: Sequence[int]) -> str:
        """Decode the tokens and return the characters they complete.

        Most tokens start and end on a character boundary. These are decoded once and cached.
        """
        parts = [*map(self._whole.get, token_ids), None]
        i = 0
        while (i := i if self._pending else parts.index(None, i)) < len(token_ids):
            parts[i] = self._read(token_ids[i])
            i += 1
        return "".join(parts[:-1])

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for a new stream."""
        pending, self._pending = self._pending, b""
        return _REPLACEMENT_CHAR if pending else ""

    def _read(self, token_id: int) -> str:
        text, starts_on_boundary = "", not self._pending
        for byte in self._tokens.get(token_id, _REPLACEMENT_CHAR.encode()):
            decoded, self._pending = _utf8_step(self._pending, byte)
            text += decoded
        if starts_on_boundary and not self._pending and token_id in self._tokens:
            self._whole[token_id] = text
        return text


def _utf8_step(pending: bytes, byte: int) -> tuple[str, bytes]:
    if not pending:
        if byte in _UTF8_FORM_BY_LEAD_BYTE:
            return "", bytes([byte])
        return chr(byte) if byte < 0x80 else _REPLACEMENT_CHAR, b""
    valid_second_bytes, length = _UTF8_FORM_BY_LEAD_BYTE[pending[0]]
    if byte not in (valid_second_bytes if len(pending) == 1 else _CONTINUATION_BYTES):
        text, pending = _utf8_step(b"", byte)
        return _REPLACEMENT_CHAR + text, pending
    pending += bytes([byte])
    return (pending.decode(), b"") if len(pending) == length else ("", pending)
