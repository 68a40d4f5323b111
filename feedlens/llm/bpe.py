"""Byte-pair encoding and decoding of whole texts.

A word is encoded by backtracking instead of by repeated merging: an
Aho-Corasick automaton lists every vocabulary token found in the word, the
longest token at the current position is taken, and it is kept only if merging
could leave it standing next to the token before it. Otherwise the next shorter
token is tried, or the last choice is withdrawn. The result is exactly that of
applying the merges in rank order. Whether two tokens may stand side by side is
looked up in a pair table that fills as pairs are met.

Decoding gathers the tokens' bytes from one buffer through an offset table.

The tokenizer file is read once where the job starts and broadcast (its size is
that of the vocabulary, whatever the data).
"""

from __future__ import annotations

import json
import os
import unicodedata

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import documents, map_slices

TOKENIZER_FILE = "word_bpe_49k.json"

#: Words and pairs of neighbouring tokens remembered by each Python worker.
WORD_CACHE = 150_000
PAIR_CACHE = 150_000

#: Control characters that ``str.split`` takes for white space and Unicode does not.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")

#: Marks the end of a word inside the automaton's keys.
_END = "\n"


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Filled(dict):
    """A table that computes missing entries and starts anew when it is full."""

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class OffsetTable:
    """Strings by id, stored end to end; ``join`` gathers many of them at once."""

    def __init__(self, strings: list[str]):
        parts = [s.encode() + b" " for s in strings]
        self.buffer = np.frombuffer(b"".join(parts), np.uint8)
        self.offsets = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([len(p) for p in parts], out=self.offsets[1:])

    def join(self, ids: np.ndarray) -> bytes:
        """The strings of ``ids``, separated by one space."""
        if not len(ids):
            return b""
        starts = self.offsets[ids]
        sizes = self.offsets[ids + 1] - starts
        ends = np.cumsum(sizes)
        where = np.repeat(starts - ends + sizes, sizes)
        where += np.arange(ends[-1])
        return self.buffer[where[:-1]].tobytes()


class WordBpe:
    """Encoder and decoder of a word-level BPE tokenizer in the JSON format of
    the ``tokenizers`` library (byte-level letters, an end-of-word suffix)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        mark = lambda token: token.removesuffix(suffix) + _END * token.endswith(suffix)
        self.ids = {mark(t): i for t, i in model["vocab"].items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: (left id, right id) -> (rank, merged id); merged id -> (rank, left, right)
        self.merged, self.parts = {}, {}
        for rank, (a, b) in enumerate(pairs):
            left, right, whole = (self.ids[mark(x)] for x in (a, b, a + b))
            self.merged[left, right] = rank
            self.parts[whole] = (rank, left, right)
        self.tokens = ahocorasick.Automaton()
        for token, i in self.ids.items():
            self.tokens.add_word(token, i)
        self.tokens.make_automaton()
        self.sizes = [0] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.sizes[i] = len(token)
        self.packed = [np.int32(i).tobytes() for i in range(len(self.sizes))]
        self.letters = _byte_letters()
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"]
                       if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.special = {t["content"]: np.int32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self.special_pattern = regex.compile(
            "(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        names = {i: t for t, i in model["vocab"].items()}
        names |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.names = OffsetTable([names.get(i, "") for i in range(max(names) + 1)])
        self.encoded = _Filled(self._encode_run, WORD_CACHE)
        self.encoded_words = _Filled(self._encode_word, WORD_CACHE // 4)
        self.compatible = _Filled(self._compatible, PAIR_CACHE)

    def _compatible(self, pair: int) -> bool:
        """Whether merging the text of both tokens ends with just these two.

        Undoes the merges of both sides from the latest to the earliest. At each
        step the two tokens at the seam existed together until the next-later merge
        of the two sides; had a merge across the seam ranked before it, that one
        would have been applied and the tokens would not stand side by side.
        """
        left, right = pair >> 32, pair & 0xFFFFFFFF
        until = len(self.parts)
        while True:
            across = self.merged.get((left, right))
            a, b = self.parts.get(left), self.parts.get(right)
            if across is not None and (across < until):
                return False
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                until, left = a[0], a[2]
            else:
                # At equal ranks the left side is merged first, so a merge across
                # the seam of the same rank would still have come before this one.
                until, right = b[0] + 1, b[1]

    def _encode_word(self, word: str) -> bytes:
        text = "".join([self.letters[b] for b in word.encode()]) + _END
        whole = self.ids.get(text)
        if whole is not None:
            return self.packed[whole]
        # Tokens that start at each position, shortest first.
        starting, sizes = [[] for _ in text], self.sizes
        for end, token in self.tokens.iter(text):
            starting[end + 1 - sizes[token]].append(token)
        # The text before a position has one valid encoding, so a position that
        # led nowhere once is never worth reaching again.
        chosen, hopeless = [], set()
        compatible, at, last = self.compatible, 0, -1
        while at < len(text):
            options = starting[at]
            while options:
                token = options.pop()
                if ((last < 0 or compatible[last << 32 | token])
                        and at + sizes[token] not in hopeless):
                    chosen.append(token)
                    at, last = at + sizes[token], token
                    break
            else:
                hopeless.add(at)
                at -= sizes[chosen.pop()]
                last = chosen[-1] if chosen else -1
        return b"".join([self.packed[t] for t in chosen])

    def _encode_run(self, text: str) -> bytes:
        words = self.words.findall(text)
        if len(words) == 1:
            return self._encode_word(words[0])
        return b"".join([self.encoded_words[w] for w in words])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``; strings of special tokens become those tokens."""
        pieces = self.special_pattern.split(text) if self.special_pattern else [text]
        out = []
        for piece in pieces:
            if piece in self.special:
                out.append(self.special[piece])
            elif piece:
                # Letter by letter, sigma has one lower-case form.
                plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                if _SEPARATORS.search(plain):
                    out.append(self._encode_run(plain))
                else:
                    out.extend(map(self.encoded.__getitem__, plain.split()))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' text, joined by one space."""
        return self.names.join(ids).decode()


_LOADED: dict[int, WordBpe] = {}


def _loaded(spec) -> WordBpe:
    """This worker's encoder of a broadcast tokenizer file."""
    key = hash(spec.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(spec.value)
    return _LOADED[key]


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids, decoded`` of every row of ``docs``.

    A null text counts as empty and has no tokens; repeated rows and ids are
    each encoded; further columns of ``docs`` are ignored.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = _loaded(spec)
        ids = [bpe.encode(t or "") for t in batch.column(1).to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [batch.column(0),
             pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, np.int32)])),
             pa.array([bpe.decode(i) for i in ids], pa.string())],
            ["doc_id", "token_ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, encode, f"doc_id {kind}, token_ids array<int>, decoded string")


def default_tokenizer_path() -> str:
    """The word-level tokenizer below the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the encoded and decoded text of every document."""
    encoded = encode_texts(documents(spark, base), default_tokenizer_path())
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
