"""SentencePiece encoding and decoding with shared-prefix forward tables.

A text is cut into marked words (the marks stand for the blanks before a word)
that no piece crosses. The distinct words of a batch are sorted, which visits
the trie of their prefixes depth first, and encoded with a forward table: for
each prefix, the piece that ends its best encoding. A word keeps the table of
the prefix it shares with the word before it.

The models are byte-pair models, whose encoding is not the one of highest
total score, so the forward step differs from a plain Viterbi step in its test:
a piece may follow the last piece of a shorter prefix exactly if merging the
two pieces' characters by rank gives those two pieces again. One piece passes
for each prefix, and the result equals the merge procedure's.

Encoded words are kept between batches up to `KEEP_CHARACTERS` in all. Every row
is worked on alone: no shuffle, and a lost task repeats its rows only.

Defined results: a null text has null ids and a null decoding; an empty text
has no ids; characters without a piece become byte pieces; repeated rows get
equal results; an empty table stays empty.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from storelens.llm.common import free_name

MARK = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
KEEP_CHARACTERS = 10_000_000
BATCH_TEXTS = 400


class PieceModel:
    """Pieces of a model file, with encoding by forward tables."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        plain = [i for i in range(size) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.ids = {self.model.id_to_piece(i): i for i in plain}
        self.rank = {piece: -self.model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = self.model.unk_id()
        self.has_bytes = self.model.is_byte(self.bytes[0])
        raw = {self.bytes[b]: bytes([b]) for b in range(256)} if self.has_bytes else {}
        raw |= {i: piece.replace(MARK, " ").encode() for piece, i in self.ids.items()}
        raw[self.unknown] = " ⁇ ".encode()
        self.raw = pa.array([raw.get(i, b"") for i in range(size)], pa.binary())
        # Words end before a mark unless a piece has a mark after another character.
        crossing = any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.ids)
        newline = any("\n" in piece and len(piece) > 1 for piece in self.ids)
        # Nor does a piece go on from a letter to another sign, in most models.
        ending = any(re.search(f"[{LETTERS}][^{LETTERS}{MARK}]", piece) for piece in self.ids)
        if crossing or newline or ending:
            self.words = re.compile(".+" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+", re.DOTALL)
        else:
            self.words = re.compile(f"{MARK}*(?:[{LETTERS}]+|[^{LETTERS}{MARK}\n]+[{LETTERS}]*)|{MARK}+|\n")
        self.known: dict[str, bytes] = {}
        self.held = 0
        # For each piece, which pieces it may follow, as far as seen.
        self.follows: dict[str, dict[str, bool]] = {piece: {} for piece in self.ids}

    def _merged(self, text: str) -> list[str]:
        """`text` by repeated merging of the neighbours with the best joint rank."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == np.inf:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _code(self, piece: str) -> bytes:
        """The ids of a piece, or of a character without one, as 32-bit numbers."""
        if piece in self.ids:
            return np.int32(self.ids[piece]).tobytes()
        return np.array([self.bytes[b] for b in piece.encode()] if self.has_bytes else [self.unknown], np.int32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Encode `words`, in sorted order, and remember them."""
        follows, longest, codes = self.follows, self.longest, {}
        last, before = [""], ""
        for word in sorted(words):
            same = len(os.path.commonprefix((before, word)))
            del last[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = word[start:end]
                    after = follows.get(piece)
                    if after is None:
                        if end - start > 1:
                            continue
                        after = follows[piece] = {}  # a character without a piece
                    left = last[start]
                    fits = after.get(left)
                    if fits is None:
                        fits = after[left] = not start or self._merged(left + piece) == [left, piece]
                    if fits:
                        break
                last.append(piece)
            pieces, end = [], len(word)
            while end:
                piece = last[end]
                code = codes.get(piece)
                if code is None:
                    code = codes[piece] = self._code(piece)
                pieces.append(code)
                end -= len(piece)
            pieces.reverse()
            self.known[word] = b"".join(pieces)
            self.held += len(word)
            before = word

    def encode(self, texts: list[str | None]) -> pa.Array:
        split = [self.words.findall(self.model.normalize(t)) if t else [] for t in texts]
        if self.held > KEEP_CHARACTERS:
            self.known.clear()
            self.held = 0
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        rows = [b"".join(map(self.known.__getitem__, words)) for words in split]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        ids = pa.array(np.frombuffer(b"".join(rows), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids, mask=pa.array([t is None for t in texts]))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of `ids`, put together from the bytes of the pieces."""
        offsets = ids.offsets.to_numpy()
        pieces = ids.values.slice(offsets[0], offsets[-1] - offsets[0])
        spelt = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pc.take(self.raw, pieces), mask=ids.is_null())
        texts = pc.binary_join(spelt, b"")
        # The mark that normalisation puts in front is no part of the text.
        texts = pc.if_else(pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:  # Ids that are no encoding may spell half a character.
            return pa.array([None if t is None else t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at `path`, once per Python process."""
    return PieceModel(path)


def _apply(df: DataFrame, model_path: str, column: str, into: Mapping[str, T.DataType], work: Callable[[PieceModel, pa.Array], list[pa.Array]]) -> DataFrame:
    """Add the columns `into`, made by `work` from the values of `column`, in
    batches of bounded size."""
    df.sparkSession.sparkContext.addFile(model_path)
    name, taken = os.path.basename(model_path), {}
    for i, kind in enumerate(into.values()):
        taken[free_name(df, f"_coded{i}")] = kind

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                for new, values in zip(taken, work(model, part.column(part.schema.get_field_index(column))), strict=True):
                    part = part.append_column(new, values)
                yield part

    out = df.mapInArrow(run, T.StructType([*df.schema.fields, *(T.StructField(c, kind) for c, kind in taken.items())]))
    return out.withColumns({c: F.col(new) for c, new in zip(into, taken, strict=True)}).drop(*taken)


def encode(df: DataFrame, model_path: str, text: str = "text", into: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the piece ids of column `text` as `into`, and what they decode to as
    `decoded` if that is named. `model_path` is a file of the driver."""
    columns = {into: T.ArrayType(T.IntegerType())} | ({decoded: T.StringType()} if decoded else {})

    def work(model: PieceModel, column: pa.Array) -> list[pa.Array]:
        ids = model.encode(column.to_pylist())
        return [ids, model.decode(ids)] if decoded else [ids]

    return _apply(df, model_path, text, columns, work)


def decode(df: DataFrame, model_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text of the piece ids in column `ids` as `into`."""
    return _apply(df, model_path, ids, {into: T.StringType()}, lambda model, column: [model.decode(column)])
