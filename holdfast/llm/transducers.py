"""Count tokens by compiling a byte-level BPE tokenizer into two deterministic finite-state transducers.

The splitter (pre-tokenizer) splits a text into the pieces that the tokenizer's regex would match. It has eight states,
so each chunk of the text is run from all of them at once, and a prefix scan over the chunks' state maps gives its actual
start state. The merger reads the bytes of a piece, and each of its transitions emits the change in token count.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from holdfast.errors import HoldfastError

CHUNK_BYTES = 128
# Bytes split at a time. Bounds the working memory regardless of text length.
SECTION_BYTES = 4 * 1024 * 1024
# Maximum lookahead needed to decide whether a piece starts at a given byte.
LOOKAHEAD_BYTES = 8
# The merger's transitions are compiled lazily. Exceeding this limit clears the cache, which doesn't affect the results.
MAX_TRANSITIONS = 500_000

# Sentinels for the end of a text and for a special token. Neither byte occurs in valid UTF-8.
END_BYTE, SPECIAL_BYTE = 0xFE, 0xFF
# Contraction suffixes that the regex splits off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Splitter input symbols. Each one also encodes the regex's short lookahead.
(
    LETTER,
    DIGIT,
    OTHER,
    BLANK,
    INSIDE_CHARACTER,
    BREAK,
    LAST_SPACE,
    LAST_BLANK,
    QUOTE_OF_1,
    QUOTE_OF_2,
) = range(10)
# Splitter states. The first four represent runs of the symbols with the same values.
(
    IN_LETTERS,
    IN_DIGITS,
    IN_OTHERS,
    IN_BLANKS,
    BETWEEN,
    AFTER_SPACE,
    ONE_TO_GO,
    TWO_TO_GO,
) = range(8)
N_SYMBOLS, N_STATES = 10, 8


def _split_step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the splitter's next state and whether a piece starts at this symbol."""
    if symbol == INSIDE_CHARACTER:
        return state, False
    if state in (ONE_TO_GO, TWO_TO_GO):
        return (BETWEEN if state == ONE_TO_GO else ONE_TO_GO), False
    if symbol in (LETTER, DIGIT, OTHER, BLANK):
        return symbol, state not in (symbol, AFTER_SPACE)
    if symbol in (QUOTE_OF_1, QUOTE_OF_2) and state in (IN_OTHERS, AFTER_SPACE):
        return IN_OTHERS, False
    return {LAST_SPACE: AFTER_SPACE, QUOTE_OF_1: ONE_TO_GO, QUOTE_OF_2: TWO_TO_GO}.get(
        symbol, BETWEEN
    ), True


_STEPS = np.array(
    [
        _split_step(state, symbol)
        for symbol in range(N_SYMBOLS)
        for state in range(N_STATES)
    ],
    np.uint8,
)
_NEXT_STATE = _STEPS[:, 0].copy()
_STARTS_PIECE = _STEPS[:, 1].astype(bool)


def scan_state_maps(maps: np.ndarray) -> np.ndarray:
    """Compose the chunks' entry-to-exit state maps with an inclusive prefix scan, in O(log n) steps."""
    maps, stride = maps.copy(), 1
    while stride < len(maps):
        maps[stride:] = np.take_along_axis(maps[stride:], maps[:-stride], axis=1)
        stride *= 2
    return maps


def _piece_starts(symbols: np.ndarray) -> np.ndarray:
    padded = np.pad(
        symbols, (0, -len(symbols) % CHUNK_BYTES), constant_values=INSIDE_CHARACTER
    )
    steps = np.ascontiguousarray(padded.reshape(-1, CHUNK_BYTES).T) * np.uint8(N_STATES)
    maps = np.arange(N_STATES, dtype=np.uint8)[:, None]
    for step in steps:
        maps = _NEXT_STATE.take(step + maps)
    states = np.append(np.uint8(BETWEEN), scan_state_maps(maps.T)[:-1, BETWEEN])
    for step in steps:
        step += states
        states = _NEXT_STATE.take(step)
    return np.flatnonzero(_STARTS_PIECE.take(steps).T)


def _classify_bytes(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Map each byte to its input symbol. ``data`` must end with ``END_BYTE``."""
    symbols = np.concatenate(
        [classes[:128], np.full(126, INSIDE_CHARACTER), [BREAK, BREAK]]
    ).astype(np.uint8)[data]
    lead_offsets = np.flatnonzero((data >= 0xC0) & (data < END_BYTE))
    multibyte_chars = data[symbols == INSIDE_CHARACTER].tobytes().decode()
    symbols[lead_offsets] = classes[
        np.frombuffer(multibyte_chars.encode("utf-32-le"), np.uint32)
    ]

    blanks = np.flatnonzero(symbols == BLANK)
    next_symbols = symbols[blanks + 1 + (data[blanks] >= 0xC0) + (data[blanks] >= 0xE0)]
    last_blanks = blanks[(next_symbols != BLANK) & (next_symbols != BREAK)]
    symbols[last_blanks] = np.where(
        data[last_blanks] == ord(" "), LAST_SPACE, LAST_BLANK
    )

    quotes = np.flatnonzero(data == ord("'"))
    for suffix in CONTRACTIONS:
        matches = [
            data.take(quotes + offset, mode="clip") == byte
            for offset, byte in enumerate(suffix.encode(), 1)
        ]
        symbols[quotes[np.all(matches, axis=0)]] = (
            QUOTE_OF_1 if len(suffix) == 1 else QUOTE_OF_2
        )
    return symbols


def _iter_sections(
    data: np.ndarray, classes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sections of ``data`` aligned to piece boundaries, each with the start offsets of its pieces.

    A section only grows to fit an oversized piece. The splitter needs no earlier context at the start of a piece, so
    each section resumes at the last piece start that truncating the previous section can't have affected.
    """
    size = SECTION_BYTES
    while size < len(data):
        stop = next(
            offset for offset in range(size, -1, -1) if data[offset] & 0xC0 != 0x80
        )
        starts = _piece_starts(
            _classify_bytes(np.append(data[:stop], np.uint8(END_BYTE)), classes)
        )
        safe_starts = starts[starts <= stop - LOOKAHEAD_BYTES]
        if len(safe_starts) > 1:
            yield data[: safe_starts[-1]], safe_starts[:-1]
            data, size = data[safe_starts[-1] :], SECTION_BYTES
        else:
            size *= 2
    yield data, _piece_starts(_classify_bytes(data, classes))


class BpeMerger:
    """Counts the BPE tokens of a piece incrementally, one byte at a time.

    Removing the last token of a text leaves the tokenization of the rest unchanged. So a new byte changes the count
    by a delta that depends only on how far back the new last token extends. A state holds the context needed to
    compute it: the longest suffix of the input that is a prefix of some token and, for each of its bytes, the token
    that ended there and the count delta.
    """

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.origins = {
            left + right: (right, rank) for (left, right), rank in self.ranks.items()
        }
        self.beginnings = {
            token[:length] for token in self.origins for length in range(len(token))
        } | {b""}
        self._forget()

    def _forget(self) -> None:
        self.states = [(b"", (), ())]
        self.numbers = {self.states[0]: 0}
        self.transitions: dict[int, tuple[int, int]] = {}

    def _last_token(self, last_tokens: tuple[bytes, ...], token: bytes) -> bytes:
        """Merge ``token`` leftwards while its merge ranks ahead of the one that would consume its left neighbour."""
        while len(token) <= len(last_tokens):
            neighbour = last_tokens[-len(token)]
            competing_rank = len(self.ranks)
            left_token = None
            while neighbour:
                if self.ranks.get((neighbour, token), competing_rank) < competing_rank:
                    left_token = neighbour
                neighbour, competing_rank = self.origins.get(neighbour, (None, 0))
            if left_token is None:
                break
            token = left_token + token
        return token

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        window, last_tokens, deltas = self.states[state >> 8]
        token = self._last_token(last_tokens, bytes([byte]))
        delta = 1 - sum(deltas[len(deltas) + 1 - len(token) :])
        window += bytes([byte])
        suffix_start = next(
            start
            for start in range(len(window) + 1)
            if window[start:] in self.beginnings
        )
        next_state = (
            window[suffix_start:],
            (*last_tokens, token)[suffix_start:],
            (*deltas, delta)[suffix_start:],
        )
        if next_state not in self.numbers:
            self.numbers[next_state] = len(self.states) << 8
            self.states.append(next_state)
        transition = self.transitions[state | byte] = (self.numbers[next_state], delta)
        return transition

    def count(self, piece: bytes) -> int:
        if len(self.transitions) > MAX_TRANSITIONS:
            self._forget()
        state = 0
        total = 0
        get_transition = self.transitions.get
        for byte in piece:
            state, delta = get_transition(state | byte) or self._compile(state, byte)
            total += delta
        return total


@dataclass(frozen=True)
class TokenCounter:
    classes: np.ndarray
    specials: list[bytes]
    merger: BpeMerger

    @classmethod
    def of(
        cls,
        classes: np.ndarray,
        special_tokens: list[bytes],
        merges: list[tuple[bytes, bytes]],
    ) -> "TokenCounter":
        return cls(classes, special_tokens, BpeMerger(merges))

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each UTF-8 text."""
        joined = b"".join(text + bytes([END_BYTE]) for text in texts)
        for special_token in self.specials:
            joined = joined.replace(special_token, bytes([SPECIAL_BYTE]))
        text_end_totals, total = [], 0
        for section, starts in _iter_sections(
            np.frombuffer(joined, np.uint8), self.classes
        ):
            running_totals = total + np.cumsum(self._piece_counts(section, starts))
            text_end_totals.append(running_totals[section[starts] == END_BYTE])
            total = running_totals[-1]
        return np.diff(np.concatenate(text_end_totals), prepend=0) - 1

    def _piece_counts(self, section: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the token count of each piece, running the merger once per distinct piece."""
        buffers = [
            None,
            pa.py_buffer(np.append(starts, len(section))),
            pa.py_buffer(section),
        ]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        counts = np.fromiter(
            map(self.merger.count, pieces.dictionary.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        return counts[pieces.indices.to_numpy()]


def _character_classes() -> np.ndarray:
    """Map each code point to its symbol, using the same Unicode version as the tokenizer library's regexes."""
    classes = np.full(0x110000, OTHER, np.uint8)
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype(np.uint32)
    for symbol, negated_pattern in (
        (LETTER, r"\P{L}+"),
        (DIGIT, r"\P{N}+"),
        (BLANK, r"\S+"),
    ):
        remove_non_members = normalizers.Replace(
            Regex(negated_pattern), ""
        ).normalize_str
        for batch in np.array_split(code_points, 64):
            members = remove_non_members(batch.tobytes().decode("utf-32-le"))
            classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = symbol
    return classes


def read_byte_level_bpe(
    tokenizer_json: str,
) -> tuple[np.ndarray, list[bytes], list[tuple[bytes, bytes]]]:
    """Parse a ``tokenizer.json`` string into ``TokenCounter.of`` arguments. Only plain byte-level BPE is accepted."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or any(
            [
                config["normalizer"],
                pre_tokenizer["add_prefix_space"],
                *map(model.get, unsupported_options),
            ]
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise HoldfastError("only plain byte-level BPE tokenizers can be compiled")
    # The file encodes printable bytes as themselves and all other bytes as characters starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_decoder = dict(
        enumerate((byte for byte in range(256) if byte not in printable), 0x100)
    )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(byte_decoder).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    if len({left + right for left, right in merges}) < len(merges):
        raise HoldfastError(
            "a tokenizer in which several merges make the same token can't be compiled"
        )
    special_tokens = sorted(
        (token["content"].encode() for token in added_tokens), key=len, reverse=True
    )
    return _character_classes(), special_tokens, merges
