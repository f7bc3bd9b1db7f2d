"""SentencePiece encoding and decoding with a byte-pair model.

Texts split into marked words: runs of the space mark with what follows. No
piece crosses such a border, so each distinct word is encoded once. Distinct
words are sorted, which lays out their trie, and walked depth first: a word
keeps the forward states of the prefix it shares with the one before.

A forward state is the last piece of the best path to that place. A path is
the model's own result exactly if each two neighbouring pieces are what the
model makes of their joint text, so each place has one valid last piece.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
MODEL = "piece_bpe_32k.model"
KEPT_BYTES = 64 << 20  # of words and their pieces, per Python process
PART = 1_000_000  # letters encoded together
KEPT_PAIRS = 1 << 19  # neighbouring pieces remembered, per Python process; about 100 bytes each


class Pieces:
    """Encodes and decodes with the pieces of a byte-pair model that has byte fallback."""

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.names)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: model.get_score(i) for i in plain}
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(len(self.names)) if model.is_byte(i)}
        self.values = {i: b for b, i in self.bytes.items()}
        self.shown = [None if i in self.values else name for i, name in enumerate(self.names)]
        self.codes = {name: i.to_bytes(4, sys.byteorder) for name, i in self.ids.items()}
        self.starts = {name[:n]: name[:n] for name in self.ids for n in range(1, len(name) + 1)}
        self.words: dict[str, bytes] = {}  # pieces as 32-bit numbers
        self.kept = 0
        self.steps: dict[str, list[tuple[float, str, str]] | None] = {}
        self.fits = lru_cache(KEPT_PAIRS)(self._fits)
        self.ending = lru_cache(100_000)(self._ending)

    def _merges(self, piece: str) -> list[tuple[float, str, str]] | None:
        """(score, first part, last part) after each merge of the piece's
        letters, best score and then leftmost first; None if they don't end as one part."""
        if piece not in self.steps:
            parts, steps = list(piece), []
            while len(parts) > 1:
                best = max(((self.scores[parts[i] + parts[i + 1]], -i) for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in self.scores), default=None)
                if best is None:
                    break
                i = -best[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                steps.append((best[0], parts[0], parts[-1]))
            self.steps[piece] = steps if len(parts) == 1 else None
        return self.steps[piece]

    def _fits(self, a: str, b: str) -> bool:
        """Whether merging the letters of a + b gives a and b.

        Both pieces' own merges are followed in their joint order; a and b stay
        apart unless a merge across their border comes first at some time.
        """
        left, right = self._merges(a), self._merges(b)
        scores, i, j, x, y = self.scores, 0, 0, a[-1], b[0]
        while True:
            mine = left[i][0] if i < len(left) else -np.inf
            other = right[j][0] if j < len(right) else -np.inf
            across = scores.get(x + y)
            if across is not None and across > mine and across >= other:
                return False
            if i < len(left) and mine >= other:
                x, i = left[i][2], i + 1
            elif j < len(right):
                y, j = right[j][1], j + 1
            else:
                return True

    def _ending(self, letters: str) -> tuple[str, tuple[str, ...]]:
        """The longest end of ``letters`` that starts a piece, and the pieces that end here, longest first."""
        while letters and letters not in self.starts:
            letters = letters[1:]
        ends = (letters[i:] for i in range(len(letters)))
        return self.starts.get(letters, ""), tuple(self.starts[e] for e in ends if e in self.ids and self._merges(e) is not None)

    def learn(self, words: set[str]) -> None:
        """Encodes new words in sorted order."""
        codes, fits, ending = self.codes, self.fits, self.ending
        # last[i]: the piece that ends after i letters; starts[i]: the start of a piece that may go on there
        before, last, starts = "", [""], [""]
        add, add_start = last.append, starts.append
        for word in sorted(words):
            same = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], starts[same + 1 :]
            start = starts[same]
            for end, letter in enumerate(word[same:], same + 1):
                start, pieces = ending(start + letter)
                add_start(start)
                for piece in pieces:
                    prior = last[end - len(piece)]
                    if prior not in codes or fits(prior, piece):
                        add(piece)
                        break
                else:
                    add(letter)  # no piece: goes to bytes
            found, end = [], len(word)
            while end:
                piece = last[end]
                end -= len(piece)
                found.append(codes.get(piece) or b"".join(self.bytes[b].to_bytes(4, sys.byteorder) for b in piece.encode()))
            self.words[word], before = b"".join(reversed(found)), word
            self.kept += 2 * len(word) + 4 * len(found) + 250

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        split = [WORD.findall((MARK + t).replace(" ", MARK)) if t else [] for t in texts]
        if self.kept > KEPT_BYTES:
            self.words, self.kept = {}, 0
        self.learn(set(chain.from_iterable(split)).difference(self.words))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, ws)), np.int32) for ws in split]

    def decode(self, ids) -> str:
        ids = np.asarray(ids, np.int32).tolist()
        try:
            out = "".join(map(self.shown.__getitem__, ids))
        except TypeError:  # some ids stand for single bytes
            out = b"".join(bytes([self.values[i]]) if i in self.values else self.names[i].encode() for i in ids).decode(errors="replace")
        return out.replace(MARK, " ")[1:]


@lru_cache(1)
def _coder(proto: bytes) -> Pieces:
    """One per Python process, so that later tasks know the words of earlier ones."""
    return Pieces(proto)


def _parts(texts: pd.Series) -> Iterator[list[str | None]]:
    """``texts`` in runs of about PART letters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= PART:
            yield part
            part, size = [], 0
    if part:
        yield part


def _model(spark, path: str | None):
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return spark.sparkContext.broadcast(f.read())  # one vocabulary, about half a megabyte


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` plus ``pieces`` (ids) and ``exact`` (decoding gives the text back).

    Null and empty texts have no pieces. A text that holds the space mark
    itself (U+2581) decodes with a space there, as the format has it.
    """
    proto = _model(docs.sparkSession, model_path)

    @F.pandas_udf("struct<pieces:array<int>,exact:boolean>")
    def coded(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pieces = _coder(proto.value)
        for texts in batches:
            for part in _parts(texts):
                ids = pieces.encode(part)
                exact = [pieces.decode(i) == (t or "") for i, t in zip(ids, part, strict=True)]
                yield pd.DataFrame({"pieces": ids, "exact": exact})

    return docs.withColumn("_coded", coded("text")).withColumns({"pieces": F.col("_coded.pieces"), "exact": F.col("_coded.exact")}).drop("_coded")


def decode_pieces(coded: DataFrame, model_path: str | None = None) -> DataFrame:
    """``coded`` plus ``decoded``, the text of its ``pieces``; null stays null."""
    proto = _model(coded.sparkSession, model_path)

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = _coder(proto.value)
        for ids in batches:
            yield ids.map(lambda x: None if x is None else pieces.decode(x))

    return coded.withColumn("decoded", texts("pieces"))


def document_pieces(spark, data_dir: str) -> DataFrame:
    """The pieces of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs).select("doc_id", F.size("pieces").alias("n_pieces"), "exact", "pieces")
