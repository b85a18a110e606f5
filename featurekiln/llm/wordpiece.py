"""Byte-pair encoding and decoding of whole texts with a word-level vocabulary.

The vocabulary file is a ``tokenizers`` JSON file of the kind that lower-cases text, drops white space and
marks word ends with a suffix.  Words are independent of each other there, so each distinct word is encoded
once.  Distinct words are inserted into a trie of their symbols.  Going down the trie depth first, every
node gets the last token of its prefix: the one suffix of the prefix that is a token and that merging would
leave apart from the last token before it.  The encoding of a prefix is the encoding up to that token plus
the token, so words that share a prefix share its encoding.  Which tokens a prefix can end with depends only on
its longest end that begins a token, so that end is carried down the trie too.

Texts are handled in runs of bounded size, and once more than ``KNOWN_WORDS`` words are known, those that the
current run does not use are dropped, so memory stays bounded for any text.  Special tokens written in a text get their own
ids, as the library does it.  A null text encodes and decodes like an empty one: no tokens, empty text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
KNOWN_WORDS = 200_000
KNOWN_PAIRS = 1_000_000
TRIE_WORDS = 50_000
RUN_BYTES = 2_000_000

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# str.split() also splits at these four control characters, which the vocabulary counts as text.
_CONTROLS = regex.compile("[\x1c-\x1f]")
_CHUNK = regex.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else one from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Ending:
    """The end of a prefix: the tokens it can end with, longest first, and the endings that one more symbol leads to."""

    __slots__ = ("text", "tokens", "after")

    def __init__(self, text: str, tokens: list[tuple[int, int, dict, bytes]]):
        self.text, self.tokens, self.after = text, tokens, {}


class WordEncoder:
    """Encodes and decodes with one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.suffix = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        bodies = {t: t.removesuffix(self.suffix) for t in self.ids}
        self.beginnings = {t[:i] for t, body in bodies.items() for i in range(1, len(body))} | self.ids.keys()
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[self.ids[a], self.ids[b]] = (rank, self.ids[a + b])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        # No chunk of text holds a space, so a leading one tells special tokens from equal text.
        self.special = {f" {text}": np.int32(i).tobytes() for text, i in special.items()}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        names = {i: t for t, i in (self.ids | special).items()}
        self.names = pa.array([names.get(i) for i in range(max(names) + 1)])
        self.symbols = dict(enumerate(byte_symbols()))
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = dict(self.special)
        self._forget_pairs()

    def _forget_pairs(self) -> None:
        """Start without known endings and without known pairs of tokens."""
        self.apart: dict[int, dict[int | None, bool]] = {}
        self.endings = {"": Ending("", [])}
        self.pairs = 0

    def merged(self, symbols: list[int]) -> list[int]:
        """Apply merges to ``symbols``, always the first of the lowest rank, until none is left."""
        while True:
            found = [(*self.merges[pair], at) for at, pair in enumerate(zip(symbols, symbols[1:]))
                     if pair in self.merges]
            if not found:
                return symbols
            rank, token, at = min(found, key=lambda x: (x[0], x[2]))
            symbols = [*symbols[:at], token, *symbols[at + 2:]]

    def symbols_of(self, token: int) -> list[int]:
        name = self.names[token].as_py()
        body = name.removesuffix(self.suffix)
        last = body[-1] + (self.suffix if body != name else "")
        return [self.ids[s] for s in (*body[:-1], last)]

    def stays_apart(self, left: int | None, right: int) -> bool:
        """Whether merging keeps ``left`` and ``right`` as they are when one follows the other."""
        before = [] if left is None else self.symbols_of(left)
        apart = self.merged(before + self.symbols_of(right)) == [t for t in (left, right) if t is not None]
        self.apart[right][left] = apart
        self.pairs += 1
        return apart

    def follow(self, ending: Ending, symbol: str) -> Ending:
        """The ending that ``symbol`` leads to from ``ending``."""
        text = ending.text + symbol
        while text not in self.beginnings:
            text = text[1:]
        found = self.endings.get(text)
        if found is None:
            length = len(text) - len(symbol) + 1
            tokens = [(length - i, self.ids[text[i:]]) for i in range(length) if text[i:] in self.ids]
            found = self.endings[text] = Ending(text, [
                (n, token, self.apart.setdefault(token, {}), token.to_bytes(4, "little")) for n, token in tokens])
        ending.after[symbol] = found
        self.pairs += 1
        return found

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """The ids, as 32-bit numbers, of each word (given in byte symbols)."""
        trie: dict = {}
        for word in words:
            node = trie
            for symbol in word[:-1]:
                node = node.setdefault(symbol, {})
            node[word[-1] + self.suffix] = word
        out = {}
        follow, stays_apart = self.follow, self.stays_apart
        # By depth of the way down: the last token of the prefix, and the prefix's encoding.
        last: list = [None] * (max(map(len, words), default=0) + 1)
        codes = [b""] * len(last)
        start = self.endings[""]
        stack = [(below, start.after.get(symbol) or follow(start, symbol), 1) for symbol, below in trie.items()]
        while stack:
            below, ending, depth = stack.pop()
            for length, token, apart, code in ending.tokens:
                before = last[depth - length]
                fits = apart.get(before)
                if fits or fits is None and stays_apart(before, token):
                    break
            else:
                raise ValueError(f"no token ends {ending.text!r}")
            code = codes[depth - length] + code
            if isinstance(below, str):
                out[below] = code
                continue
            last[depth], codes[depth] = token, code
            after = ending.after
            for symbol, node in below.items():
                stack.append((node, after.get(symbol) or follow(ending, symbol), depth + 1))
        return out

    def words_of(self, chunk: str) -> list[str]:
        """The words of a chunk of lower-case text, in byte symbols."""
        if chunk.isascii():
            if chunk.isalpha():
                return [chunk]
            if chunk.isprintable():
                return _WORD.findall(chunk)
        return [w.encode().decode("latin-1").translate(self.symbols) for w in _WORD.findall(chunk)]

    def chunks_of(self, text: str) -> list[str]:
        """The parts of a text between white space, in lower case, and its special tokens after a space each."""
        if self.special_text and "<" in text and self.special_text.search(text):
            parts = self.special_text.split(text)
            return [c for part in parts for c in ([f" {part}"] if f" {part}" in self.special else self.chunks_of(part))]
        text = text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return _CHUNK.findall(text) if _CONTROLS.search(text) else text.split()

    def _learn(self, chunks: set[str]) -> None:
        """Make the encodings of new chunks (texts without white space) known."""
        parts = {chunk: self.words_of(chunk) for chunk in chunks}
        new = sorted({w for words in parts.values() for w in words} - self.words.keys())
        for at in range(0, len(new), TRIE_WORDS):
            self.words |= self.encode_words(new[at:at + TRIE_WORDS])
        known = self.words
        for chunk, words in parts.items():
            self.chunks[chunk] = known[words[0]] if len(words) == 1 else b"".join([known[w] for w in words])

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as a list array."""
        parts = [self.chunks_of(text) for text in texts.fill_null("").to_pylist()]
        met = set().union(*parts)
        if len(self.chunks) > KNOWN_WORDS:  # what these texts use again is worth keeping
            self.chunks = {c: self.chunks[c] for c in met & self.chunks.keys()} | self.special
            self.words = {}
        if self.pairs > KNOWN_PAIRS:
            self._forget_pairs()
        self._learn(met - self.chunks.keys())
        codes = [b"".join(map(self.chunks.__getitem__, chunks)) for chunks in parts]
        offsets = np.cumsum([0, *map(len, codes)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(codes), np.int32)))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids: the names of its tokens, joined by spaces."""
        names = pa.ListArray.from_arrays(ids.offsets, self.names.take(ids.values))
        return pc.binary_join(names, " ").fill_null("")


@cache
def encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept for all tasks of one Python worker."""
    return WordEncoder(path)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, the token ``ids`` of ``text`` and the text they decode to, ``decoded``.

    ``path`` is the vocabulary file, by default the one in the folder that TOKENIZER_DIR names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False)) // RUN_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                ids = encoder(path).encode(part["text"])
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": ids, "decoded": encoder(path).decode(ids)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(coded, f"doc_id {kind}, ids array<int>, decoded string")


def run_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the decoded text."""
    coded = encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
