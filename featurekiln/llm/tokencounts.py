"""Tokens of each section of a text, counted from one encoding of the whole text.

Encoding sections on their own gives other tokens than encoding the text, as tokens may cross a boundary.
Here the whole text is encoded once; the byte lengths of its tokens give each token's character span, and
spans are joined to the sections they fall in.  A token that crosses a boundary goes to the section that
holds its first character (rule ``"start"``) or its last one (rule ``"end"``), so the counts of a text's
sections always add up to its tokens.

Sections are lines; the line break belongs to the line it ends.  A null or empty text has one empty section
without tokens.  Rows that repeat are counted each for itself.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS = 500


@cache
def encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file and the length of each of its tokens in bytes."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("text", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_spans(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the character after its last one.

    A character whose bytes lie in several tokens belongs to the spans of all of them.
    """
    coder, sizes = encoding(path)
    ends = np.cumsum(sizes[np.array(coder.encode_ordinary(text), np.int64)])
    starts = ends - np.diff(ends, prepend=0)
    if text.isascii():
        return starts, ends
    lead = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    character = np.cumsum(lead) - 1
    return character[starts], character[ends - 1] + 1


def section_starts(text: str) -> np.ndarray:
    """The first character of each line."""
    lines = text.split("\n")
    return np.cumsum([0, *(len(line) + 1 for line in lines[:-1])])


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str = "start") -> np.ndarray:
    """Number of tokens of each section, given the sections' sorted first characters."""
    at = starts if rule == "start" else ends - 1
    return np.bincount(np.searchsorted(sections, at, side="right") - 1, minlength=len(sections))


def section_tokens(docs: DataFrame, path: str | None = None, rule: str = "start") -> DataFrame:
    """``doc_id``, ``section`` (from 0), ``start_char``, ``end_char`` and ``n_tokens`` of every line of ``text``."""
    if rule not in ("start", "end"):
        raise ValueError(f"unknown rule {rule!r}: use 'start' or 'end'")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                parts = []
                for text in batch["text"]:
                    text = text.as_py() or ""
                    sections = section_starts(text)
                    counts = attribute(*token_spans(text, path), sections, rule)
                    parts.append((np.arange(len(sections)), sections, np.append(sections[1:], len(text)), counts))
                rows = np.repeat(np.arange(len(parts)), [len(p[0]) for p in parts])
                section, start, end, count = (np.concatenate(x) for x in zip(*parts))
                yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(rows)),
                                       "section": section.astype(np.int32), "start_char": start,
                                       "end_char": end, "n_tokens": count})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        counted, f"doc_id {kind}, section int, start_char long, end_char long, n_tokens long")


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of every line of every document."""
    return section_tokens(spark.read.parquet(f"{root}/documents.parquet"))
