"""Token ids of whole texts by a word-level BPE tokenizer file."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
KEPT_WORDS = 500_000

# The tokenizer's own split pattern; it never spans white space.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def tokenizer_file(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write bytes: printable ones as themselves, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """Encodes word by word and remembers the words, which repeat far more often than texts do.

    The tokenizer lower-cases, splits at white space and merges within a word, so the
    ids of a text are those of its space-separated words in a row.  The memory is
    bounded: after ``KEPT_WORDS`` new words, those not used since the last such time are forgotten.
    """

    def __init__(self, specification: str) -> None:
        self.tokenizer = Tokenizer.from_str(specification)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _keep(self, word: str, ids: bytes) -> bytes:
        if len(self.known) > KEPT_WORDS:
            self.known, self.older = {}, self.known
        self.known[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.known.get(piece) or self.older.get(piece)
        if not ids:
            spelled = piece if piece.isascii() and piece.isprintable() else piece.encode().decode("latin-1").translate(self.letters)
            ids = self._keep(piece, np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes())
        return ids

    def _word(self, word: str) -> bytes:
        if not word:
            return b""
        if word in self.older:
            return self._keep(word, self.older[word])
        if "<|" in word and any(token in word for token in self.special):
            return self._keep(word, np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes())
        lower = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
        pieces = _PIECES.findall(lower)
        if pieces == [word]:
            return self._piece(word)
        return self._keep(word, b"".join(map(self._piece, pieces)))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
        words = text.replace("\n", " ").split(" ")
        return b"".join([self.known.get(w) or self._word(w) for w in words])


@lru_cache(maxsize=2)
def encoder(specification: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    return WordEncoder(specification)


def read_specification(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(documents: DataFrame, path: str | None = None, text_col: str = "text") -> DataFrame:
    """``documents`` without the text, with ``n_tokens``.  A null or empty text has none."""
    path = path or tokenizer_file()
    specification = documents.sparkSession.sparkContext.broadcast(read_specification(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(specification.value)
        for batch in batches:
            sizes = [len(own.encode(t.as_py() or "")) // 4 for t in batch[text_col]]
            rest = [name for name in batch.schema.names if name != text_col]
            yield pa.record_batch([*(batch[name] for name in rest), pa.array(sizes, pa.int64())], [*rest, "n_tokens"])

    rest = documents.drop(text_col)
    return documents.mapInArrow(count, rest.withColumn("n_tokens", F.lit(0).cast("long")).schema)
