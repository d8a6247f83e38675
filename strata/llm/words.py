"""Vectorised splitting of texts into the words a byte-level BPE encodes on their own.

A byte-level BPE vocabulary comes with a split pattern, and no merge crosses
a match of it. Splitting all texts of an Arrow batch at once and encoding each
distinct word once makes the cost of encoding follow the vocabulary of the
batch, not its length.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Regex, normalizers

from strata.llm.arrow_columns import text_slices

#: What the splitter implements; matches are taken from left to right.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")

LETTER, NUMBER, SPACE, OTHER, EDGE = 0, 1, 2, 3, 4
#: Words kept between batches by one Python worker, about 150 bytes each.
MAX_KEPT_WORDS = 250_000


def _classes(keep: Callable[[str, str], str]) -> np.ndarray:
    classes = np.full(0x110000, OTHER, dtype=np.uint8)
    everything = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for members, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        classes[code_points(keep(everything, members).encode())] = kind
    return classes


@functools.cache
def rank_file_classes() -> np.ndarray:
    """Class of every code point by the Unicode version that tiktoken knows."""
    one_byte = {bytes([b]): b for b in range(256)}

    def keep(text: str, members: str) -> str:  # tiktoken skips what its pattern doesn't match
        only = tiktoken.Encoding("classes", pat_str=members, mergeable_ranks=one_byte,
                                 special_tokens={})
        return bytes(only.encode_ordinary(text)).decode()

    return _classes(keep)


@functools.cache
def tokenizer_file_classes() -> np.ndarray:
    """Class of every code point by the Unicode version that tokenizers knows."""
    return _classes(lambda text, members: normalizers.Replace(
        Regex(f"[^{members}]+"), "").normalize_str(text))


def code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)


def split_words(texts: pa.Array, classes: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of all texts in order, and where each text's words begin and end.

    ``bounds[i]:bounds[i + 1]`` are the words of text ``i``. A null or empty
    text has no words. Joined together, the words give the texts back.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][: len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")[offsets[0]:offsets[-1]] if len(texts) else b""
    points = code_points(bytes(data))
    size = len(points)
    if not size:
        return pa.array([], pa.binary()), np.zeros(len(texts) + 1, dtype=np.int64)
    widths = 1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF)
    at_byte = np.zeros(size + 1, dtype=np.int64)
    np.cumsum(widths, out=at_byte[1:])
    text_at = np.searchsorted(at_byte, offsets - offsets[0])

    starts = np.flatnonzero(_word_starts(classes[points], points, text_at))
    word_at = np.append(at_byte[starts], at_byte[-1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts),
                                  [None, pa.py_buffer(word_at), pa.py_buffer(data)])
    return words, np.searchsorted(starts, text_at)


def _word_starts(kind: np.ndarray, points: np.ndarray, text_at: np.ndarray) -> np.ndarray:
    size = len(points)
    first = text_at[text_at < size]
    before = np.empty_like(kind)
    before[1:] = kind[:-1]
    before[first] = EDGE
    begins = kind != before

    # White space before a word: its last character stands alone, or joins
    # the word if it is a plain space.
    after = np.empty_like(kind)
    after[:-1] = kind[1:]
    after[first[first > 0] - 1] = EDGE
    after[-1] = EDGE
    last = np.flatnonzero((kind == SPACE) & (after < EDGE) & (after != SPACE))
    begins[last] = True
    begins[last[points[last] == ord(" ")] + 1] = False

    # English contractions, where a word begins with the apostrophe.
    marks = np.flatnonzero(points == ord("'"))
    marks = marks[begins[marks]]
    if len(marks):
        ends = text_at[np.searchsorted(text_at, marks, side="right")]
        one, two = (np.where(marks + k < ends, points[np.minimum(marks + k, size - 1)], 0)
                    for k in (1, 2))
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(marks), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        begins[marks[short | long] + 1] = False
        nexts = np.concatenate([marks[short] + 2, marks[long] + 3])
        begins[nexts[nexts < size]] = True
    return begins


class WordIds:
    """Token ids of words, each distinct word encoded once and kept for later batches."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                 classes: np.ndarray, vocabulary: int = 0,
                 max_words: int = MAX_KEPT_WORDS):
        """``encode`` gives the number of ids of each word, and all ids in a row."""
        self.encode, self.classes, self.max_words = encode, classes, max_words
        self.vocabulary = vocabulary
        self.slots: dict[bytes, int] = {}
        self.ids = pa.array([], pa.large_binary())  # of each word, 32 bits for an id
        self.used = np.zeros(0, dtype=np.int64)  # when each word was last met
        self.now = 0

    def _forget(self) -> None:
        """Keep the half of the words that were met last."""
        kept = np.argsort(-self.used, kind="stable")[: self.max_words // 2]
        names = list(self.slots)
        self.slots = {names[old]: new for new, old in enumerate(kept.tolist())}
        self.ids, self.used = self.ids.take(pa.array(kept)), self.used[kept]

    def _ids_of(self, words: list[bytes]) -> pa.Array:
        if len(self.slots) > self.max_words:
            self._forget()
        new = [w for w in words if w not in self.slots]
        if new:
            counts, ids = self.encode(new)
            self.slots.update(zip(new, range(len(self.slots), len(self.slots) + len(new))))
            self.ids = pa.concat_arrays([self.ids, pa.Array.from_buffers(
                pa.large_binary(), len(new), [None, pa.py_buffer(
                    np.append(0, np.cumsum(counts)).astype(np.int64) * 4),
                    pa.py_buffer(ids.astype(np.int32))])])
            self.used = np.append(self.used, np.zeros(len(new), np.int64))
        slots = np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))
        self.now += 1
        self.used[slots] = self.now
        return self.ids.take(pa.array(slots))

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids begin and end."""
        parts = [self._encode_slice(texts.slice(start, stop - start))
                 for start, stop in text_slices(texts)]
        counts = np.concatenate([[0], *(np.diff(bounds) for _, bounds in parts)])
        return (np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)]),
                np.cumsum(counts).astype(np.int64))

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = split_words(texts, self.classes)
        if not len(words):
            return np.zeros(0, dtype=np.int32), np.zeros(len(bounds), dtype=np.int64)
        coded = words.dictionary_encode()
        found = self._ids_of(coded.dictionary.to_pylist()).take(coded.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64)[: len(found) + 1] // 4
        return np.frombuffer(found.buffers()[2], np.int32)[: ends[-1]], ends[bounds]
