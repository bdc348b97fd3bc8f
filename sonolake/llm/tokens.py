"""Tokenize documents and split their token ids into pieces."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sonolake.llm.arrays import text_blocks, select_texts, to_utf8_bytes

ID_BYTES = 4

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
_BLOCK_BYTES = 1 << 21
_WORD_CACHE_SIZE = 1_000_000
_TRAILING_PUNCTUATION = b".,;:!?"
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_PROBE_TEXT = (
    "  It's 12,50 €: a\tTest,\r\nof  wörds!? \u0301e\u0301 ΟΔΟΣ 漢字 x--y\n\n"
    + " ".join(f"{letter}a{letter}." for letter in _LATIN_LETTERS)
)


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder(dict):
    """Encodes UTF-8 text as little-endian uint32 token ids, without adding special tokens.

    Many tokenizers drop whitespace and split letters from punctuation. If a probe text confirms that this one does,
    encodings are cached per word, and plain alphabetic words are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = self._model_spelling()
        self._plain_word = re.compile(
            f"[{''.join(map(chr, self._spelling))}]+" if self._spelling else "(?!)"
        )
        self.by_word = self._word_by_word(_PROBE_TEXT.encode()) == self._whole(
            _PROBE_TEXT
        )

    def __call__(self, text: bytes) -> bytes:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        return (
            self._word_by_word(text)
            if self.by_word
            else self._whole(text.decode(errors="replace"))
        )

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION)
        decoded = stripped.decode(errors="replace")
        if not self._plain_word.fullmatch(decoded):
            ids = self._whole(word.decode(errors="replace"))
        elif stripped != word:
            ids = self[stripped] + self[word[len(stripped) :]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._model.tokenize(decoded.translate(self._spelling))
                ]
            )
        self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _word_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def _model_spelling(self) -> dict[int, str]:
        """Map each Latin letter to its normalized, pre-tokenized form, skipping letters that split a word."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        translation_table = {}
        for letter in _LATIN_LETTERS if pre_tokenizer else ():
            word = f"a{letter}a"
            parts = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(word) if normalizer else word
            )
            if len(parts) == 1:
                translation_table[ord(letter)] = parts[0][0][1:-1]
        return translation_table


def token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of ``max_length`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and ``ids`` as little-endian uint32 values.
    The last piece may be shorter, and a null or empty text yields one piece containing only ``eos_token_id``.
    Every row is treated as a document, including duplicates and rows with a null id.
    ``tokenizer_file`` is read on the driver and its content is broadcast to the executors.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    packed_eos = _pack_ids([eos_token_id])
    piece_bytes = max_length * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in text_blocks(batches, _BLOCK_BYTES):
            encoder = TextEncoder(tokenizer_json.value) if encoder is None else encoder
            pieces = []
            for doc_id, text in zip(
                block["doc_id"].to_pylist(), to_utf8_bytes(block["text"]), strict=True
            ):
                ids = encoder(text) + packed_eos
                for index, offset in enumerate(range(0, len(ids), piece_bytes)):
                    piece_ids = ids[offset : offset + piece_bytes]
                    pieces.append(
                        (
                            doc_id,
                            index,
                            index * max_length,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
            columns = [
                pa.array(values, dtype)
                for values, dtype in zip(zip(*pieces), _PIECE_TYPES, strict=True)
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return select_texts(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)
