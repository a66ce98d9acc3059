"""Byte-pair encoding and decoding with forced boundaries.

Two neighbouring bytes that no vocabulary token holds side by side can never be
merged, so a word may be cut between them before any merging.  The fragments are
encoded on their own and their tokens joined, with the same result as encoding the
whole word.  Fragments are shorter than words and recur more often, which makes
remembering them worthwhile.

Reads vocabulary files of the ``tokenizers`` library whose model is a byte-level
BPE with a word-end mark; the library itself is not needed.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REMEMBERED = 400_000
VOCABULARY = "word_bpe_49k.json"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 on, in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes texts as the vocabulary file says."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self._end: str = model["end_of_word_suffix"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._tokens = dict(sorted({i: t for t, i in (self._ids | self._special).items()}.items()))
        self._letters = byte_letters()
        self._side_by_side = {token[i : i + 2] for token in self._ids for i in range(len(token.removesuffix(self._end)) - 1)}
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self._marks = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._words: dict[str, bytes] = {}
        self._fragments: dict[tuple[str, bool], list[int]] = {}

    def _merge(self, fragment: str, last: bool) -> list[int]:
        parts = list(fragment)
        if last:
            parts[-1] += self._end
        rank_of, never = self._ranks.get, len(self._ranks)
        while len(parts) > 1:
            ranks = [rank_of(pair, never) for pair in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == never:
                break
            at = ranks.index(lowest)
            merged = parts[at] + parts[at + 1]
            if ranks.count(lowest) == 1:
                parts[at : at + 2] = [merged]
                continue
            # All places of the pair at once, from the left: very long words would else take a pass per place.
            ranks.append(never)
            joined = parts[:at]
            while at < len(parts):
                joined.append(merged if ranks[at] == lowest else parts[at])
                at += 2 if ranks[at] == lowest else 1
            parts = joined
        return [self._ids[part] for part in parts if part in self._ids]

    def fragments(self, word: str) -> list[str]:
        """A word in byte letters, cut wherever two neighbours occur side by side in no token."""
        cuts = [i for i in range(1, len(word)) if word[i - 1 : i + 1] not in self._side_by_side]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)]

    def _encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        pieces = self.fragments("".join([self._letters[b] for b in word.encode()]))
        for i, piece in enumerate(pieces):
            key = (piece, i == len(pieces) - 1)
            if key not in self._fragments:
                if len(self._fragments) >= REMEMBERED:
                    self._fragments.clear()
                self._fragments[key] = self._merge(*key)
            ids += self._fragments[key]
        if len(self._words) >= REMEMBERED:
            self._words.clear()
        self._words[word] = out = np.array(ids, "<u4").tobytes()
        return out

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out = []
        for part in self._marks.split(text) if "<|" in text else (text,):
            if part in self._special:
                out.append(np.array([self._special[part]], "<u4").tobytes())
                continue
            if not part.isascii():
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")  # no final form, as in the vocabulary's own rules
            known = self._words.get
            out += [known(word) or self._encode_word(word) for word in self._word.findall(part.lower())]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The tokens' texts in byte letters with their word-end marks, joined by spaces, as a vocabulary without a decoder asks."""
        return " ".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, n_tokens, ids (binary, little-endian unsigned 32-bit), ids_sha256 and decoded_sha256 per row.

    ``vocabulary`` is a file that the session can read, by default
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``; it is sent to the
    executors.  NULL counts as empty text, which has no tokens.  Other columns are
    ignored; repeated rows are encoded each.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs.sparkSession.sparkContext.addFile(path)
    name = os.path.basename(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BpeCodec(SparkFiles.get(name))
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = [codec.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                        pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids], pa.string()),
                    ],
                    names=["id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids binary, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col(id_col).alias("id"), text_col).mapInArrow(encode, schema).withColumnRenamed("id", id_col)
