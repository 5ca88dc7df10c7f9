"""Token ids of whole texts with a ``tokenizers`` file, for use inside Spark tasks.

Both supported families (byte-level BPE and lower-casing word BPE) decide a token from one
word and the white space before it, and begin a new token where a mark follows a letter.  A
text is therefore cut there, every distinct word is encoded once as long as a worker
remembers it, and the ids are joined again.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa

#: Unicode white space, as the tokenizers' own split patterns see it.
WHITE_SPACE = frozenset("\t\n\x0b\x0c\r \x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000") | set(
    map(chr, range(0x2000, 0x200B)))
#: Marks that end a word they follow; none occurs in the name of a special token.
MARKS = ".,;:!?)\""

#: New words that are encoded as one string.
JOINED_WORDS = 128
#: Words in use that a worker remembers; as many again are kept until they are used or replaced.
REMEMBERED_WORDS = 300_000
#: Bytes of text encoded at once, about; a longer text is encoded whole.
SLICE_BYTES = 4 << 20


def _bytes(chars: str) -> np.ndarray:
    """Which of the 256 byte values are these ASCII characters."""
    return np.isin(np.arange(256), [ord(x) for x in chars])


_WIDE_SPACE = [np.frombuffer(x.encode(), np.uint8) for x in sorted(WHITE_SPACE) if x > "\x7f"]
_SPACE, _MARK = _bytes("\t\n\x0b\x0c\r "), _bytes(MARKS)
_ALNUM = _bytes("".join(x for x in map(chr, range(128)) if x.isalnum()))
_WIDE = np.isin(np.arange(256), [x[0] for x in _WIDE_SPACE])


def word_starts(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes of texts that begin at ``texts``.

    A word begins with a text, with a run of white space, or with one of ``MARKS`` after an
    ASCII letter or digit.
    """
    white = _SPACE[data]
    wide = np.flatnonzero(_WIDE[data])
    for code in _WIDE_SPACE if len(wide) else ():
        at = wide[wide + len(code) <= len(data)]
        for k, byte in enumerate(code):
            at = at[data[at + k] == byte]
        for k in range(len(code)):
            white[at + k] = True
    first = white.copy()
    first[1:] &= ~white[:-1]
    first[1:] |= _MARK[data[1:]] & _ALNUM[data[:-1]]
    first[texts[texts < len(data)]] = True
    return np.flatnonzero(first)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering words."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; the words new to this worker are encoded together."""
        column = pa.array([text or "" for text in texts], pa.large_string())
        _, offsets, chars = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[: len(texts) + 1]
        if not offsets[-1]:
            return [b""] * len(texts)
        starts = word_starts(np.frombuffer(chars, np.uint8)[: offsets[-1]], offsets[:-1])
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, offsets[-1])), chars).dictionary_encode()
        own = self._ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = pa.array(own, pa.large_binary()).take(words.indices)
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[np.searchsorted(starts, offsets)].tolist()
        joined = memoryview(joined)
        return [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of distinct words.  Words not used for long are forgotten."""
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        missing = [x for x in words if x not in self.known]
        self.known.update((x, self.older[x]) for x in missing if x in self.older)
        new = [x for x in missing if x not in self.older]
        self._learn([x for x in new if x[0] in WHITE_SPACE and x[-1] not in WHITE_SPACE],
                    JOINED_WORDS)
        self._learn([x for x in new if x[0] not in WHITE_SPACE or x[-1] in WHITE_SPACE], 1)
        return [self.known[x] for x in words]

    def _learn(self, words: list[str], joined: int) -> None:
        """Encode words, ``joined`` of them at a time; a token belongs to the word it starts in.

        Only words that begin with white space, and do not end with it, may be joined.
        """
        groups = [words[at: at + joined] for at in range(0, len(words), joined)]
        encoded = self.tokenizer.encode_batch(["".join(x) for x in groups], add_special_tokens=False)
        for own, found in zip(groups, encoded):
            ids = array("I", found.ids).tobytes()
            ends = [len(ids)]
            if len(own) > 1:
                starts = [start for start, _ in found.offsets]
                ends = (4 * np.searchsorted(starts, [*accumulate(map(len, own))])).tolist()
            self.known.update(zip(own, map(ids.__getitem__, map(slice, [0, *ends], ends))))


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process, kept from task to task."""
    return TextEncoder(tokenizer_json)


def encode_texts(texts: list[str | None], tokenizer_json: str, end_id: int) -> list[bytes]:
    """Ids of each text with ``end_id`` after them."""
    end = array("I", [end_id]).tobytes()
    return [ids + end for ids in text_encoder(tokenizer_json).encode(texts)]


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``SLICE_BYTES``, which share words but bound the memory."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, SLICE_BYTES))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def narrow(ids: bytes) -> bytes:
    """The ids in 16 bits each if all fit, after one byte that tells the width."""
    wide = np.frombuffer(ids, "<u4")
    if wide.size and wide.max() > 0xFFFF:
        return b"\x04" + ids
    return b"\x02" + wide.astype("<u2").tobytes()


def widen(packed: bytes) -> np.ndarray:
    """The ids behind :func:`narrow`, as unsigned 32-bit integers."""
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype("<u4")
