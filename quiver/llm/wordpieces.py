"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes each space as the marker U+2581 and puts one before the
text.  In models whose pieces hold markers only at their start, a merge never
joins a letter with a marker after it.  So a text falls into marked words (the
markers before a word, and the word), each of which is segmented by itself, and
a word gets the same ids wherever it stands.  Every task keeps a table of the
distinct marked words it has met, segments each once, and joins the ids back in
the order of the text.
"""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame

from quiver.llm.texts import map_texts

MODEL_FILE = "piece_bpe_32k.model"
TABLE_WORDS = 400_000  # the table starts anew beyond this many words
TABLE_LENGTH = 64  # longer words are segmented each time

MARKED_WORD = re.compile(" *[^ ]+| +")


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, which defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


class WordPieces:
    """Encodes whole texts as ``SentencePieceProcessor.encode(text, add_eos=True)`` does."""

    def __init__(self, model: bytes) -> None:
        self.model = spm.SentencePieceProcessor(model_proto=model)
        vocabulary = map(self.model.id_to_piece, range(self.model.vocab_size()))
        if any(re.search("[^▁]▁", piece) for piece in vocabulary):
            raise ValueError("the model has pieces that reach across a marker")
        self.marker = self.model.piece_to_id("▁")
        self.table: dict[str, list[int]] = {}

    def word_ids(self, word: str) -> list[int]:
        # the model puts the first marker before the word itself
        ids = self.model.encode(word[1:]) if len(word) > 1 else [self.marker]
        if len(word) <= TABLE_LENGTH:
            if len(self.table) >= TABLE_WORDS:
                self.table.clear()
            self.table[word] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        if text:
            known = self.table.get
            for word in MARKED_WORD.findall(" " + text.replace("▁", " ")):
                ids += known(word) or self.word_ids(word)
        ids.append(self.model.eos_id())
        return ids

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, path: str, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` in a struct ``row``, and for each text its ``ids`` (array<int>) and their ``decoded`` text.

    One row comes out per row that goes in, repeated rows included.  A null or
    empty text has the end id alone and decodes to an empty text.
    """
    model = _read(path)

    def start():
        pieces = WordPieces(model)

        def work(texts):
            ids = [pieces.encode(t.decode()) for t in texts]
            return pa.array(ids, pa.list_(pa.int32())), pa.array([pieces.decode(i) for i in ids], pa.string())

        return work

    return map_texts(docs, start, "ids array<int>, decoded string", keep, text)


def encoding_digests(docs: DataFrame, path: str, keep=("doc_id",), text: str = "text") -> DataFrame:
    """As :func:`encode_texts`, with digests made in the task instead of the long columns.

    ``n_tokens`` counts all ids, ``ids_sha256`` is taken over the decimal ids
    joined by one space, ``decoded_sha256`` over the decoded text in UTF-8.
    """
    model = _read(path)

    def start():
        pieces = WordPieces(model)
        decimal = [str(i) for i in range(pieces.model.vocab_size())]

        def work(texts):
            counts, ids_digest, text_digest = [], [], []
            for t in texts:
                ids = pieces.encode(t.decode())
                counts.append(len(ids))
                ids_digest.append(hashlib.sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digest.append(hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
            return pa.array(counts, pa.int64()), pa.array(ids_digest), pa.array(text_digest)

        return work

    return map_texts(docs, start, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", keep, text)
