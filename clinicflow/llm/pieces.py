"""SentencePiece encoding and decoding as a weighted transducer with a shortest path.

The normaliser, the pieces and the byte fallback are compiled into one machine.  Its states
are pieces: an arc leads from one piece to the next at weight 0 if the model, given both
texts joined, would leave them as these two, and is closed otherwise.  A merging model's
result is the one path through an input on which every neighbouring pair is left alone, so
the shortest path in the tropical semiring is exactly the model's own segmentation.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.workbooks import ship_package

SPACE = "▁"
#: Spaces with the word after them: no piece continues from a word into a space.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
REMEMBERED_WORDS, REMEMBERED_PAIRS = 1_000_000, 800_000


class Remembered(dict):
    """Results of a function, each computed when it is first asked for."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.function(key)
        return found


class PieceTransducer:
    """A machine for one model: pieces with their scores in order of id."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.names = [name for name, _ in pieces]
        self.bytes = {int(name[3:5], 16): i for i, (name, _) in enumerate(pieces)
                      if re.fullmatch("<0x[0-9A-F]{2}>", name)}
        special = set(self.bytes.values()) | {i for i, n in enumerate(self.names)
                                              if n in ("<unk>", "<s>", "</s>")}
        self.ids = {name: i for i, name in enumerate(self.names) if i not in special}
        self.scores = {name: score for i, (name, score) in enumerate(pieces) if i not in special}
        self.built = {name for name in self.ids if self._merged(name) == [name]}
        #: Length of the longest piece that begins with these three characters.
        self.reach: dict[str, int] = {}
        for name in self.built:
            self.reach[name[:3]] = max(len(name), self.reach.get(name[:3], 2))
        values = {i: bytes([value]) for value, i in self.bytes.items()}
        self.texts = [values.get(i, name.encode()) for i, name in enumerate(self.names)]
        self.spelled = Remembered(self._spell)
        self.words = Remembered(lambda word: b"".join(map(self.spelled.__getitem__, self.path(word))))
        self.pairs: dict[tuple[str, str], bool] = {}

    @staticmethod
    def normalise(text: str) -> str:
        """Spaces become visible, and a text begins with one."""
        return SPACE + text.replace(" ", SPACE) if text else ""

    def _merged(self, text: str) -> list[str]:
        """Join neighbours into the best piece, the leftmost first among equals, to the end."""
        parts = list(text)
        while True:
            joined = [(-self.scores[both], i) for i in range(len(parts) - 1)
                      if (both := parts[i] + parts[i + 1]) in self.scores]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at: at + 2] = [parts[at] + parts[at + 1]]

    def _open(self, one: str, other: str) -> bool:
        """Whether the arc between two pieces has weight 0."""
        if len(self.pairs) > REMEMBERED_PAIRS:
            self.pairs.clear()
        found = self.pairs[one, other] = self._merged(one + other) == [one, other]
        return found

    def path(self, word: str) -> list[str]:
        """The shortest path through a word, as pieces; an unknown character is its own piece.

        Arcs are tried depth first, longest pieces first.  Every beginning of the word has one
        open path, so an end from which no arc is open never has to be entered again.
        """
        built, pairs, reach, size = self.built, self.pairs, self.reach, len(word)
        out, closed, last, at = [], set(), "", 0
        end = min(size, reach.get(word[:3], 2))
        while at < size:
            while end > at:
                piece = word[at:end]
                if piece in built:
                    if end not in closed:
                        known = not at or pairs.get((last, piece))
                        if known or known is None and self._open(last, piece):
                            break
                elif end == at + 1:
                    break
                end -= 1
            if end > at:
                out.append(piece)
                last, at = piece, end
                end = min(size, at + reach.get(word[at: at + 3], 2))
            else:
                closed.add(at)
                end = at - 1
                at -= len(out.pop())
                last = out[-1] if out else ""
        return out

    def _spell(self, piece: str) -> bytes:
        """The id of a piece, or those of an unknown character's bytes."""
        known = self.ids.get(piece)
        ids = [self.bytes[b] for b in piece.encode("utf-8", "surrogatepass")] if known is None else [known]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        return b"".join(map(self.words.__getitem__, WORD.findall(self.normalise(text))))

    def decode(self, ids: bytes) -> str:
        """The text behind ids: the same machine read from its output side."""
        out = b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return out.decode("utf-8", "replace").replace(SPACE, " ")[1:]


def read_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a model file, in order of id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


_MACHINES: dict[int, PieceTransducer] = {}


def encode_and_decode(docs: DataFrame, pieces: list[tuple[str, float]],
                      keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs``, with its text encoded and decoded again.

    Adds ``n_pieces``, ``ids`` (little-endian unsigned 32-bit) and ``decoded``, in place of columns of
    these names.  A null text is empty and has no pieces.  Repeated rows get equal results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(pieces)
    key, added = hash(tuple(pieces)), ["n_pieces", "ids", "decoded"]
    keep = [c for c in keep if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _MACHINES.get(key) or _MACHINES.setdefault(key, PieceTransducer(shared.value))
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [machine.encode(x or "") for x in part.column(0).to_pylist()]
                yield pa.record_batch(
                    [*part.columns[1:], pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array(map(machine.decode, ids), pa.string())],
                    names=keep + added)

    schema = docs.select(*keep).schema
    for name, kind in zip(added, ("long", "binary", "string")):
        schema = schema.add(name, kind)
    return docs.select(F.col("text").alias("read"), *keep).mapInArrow(run, schema)
