"""Exact token counts at every prefix of a text, by dynamic programming over the vocabulary.

Byte-pair encodings have a prefix property: drop the last token of a text's encoding and the rest
is the encoding of the shorter text. So the count at a position is one more than the count where
the last token starts, and the last token is the one vocabulary piece ending there that stays
apart from the token before it. Whether two tokens stay apart is asked of the tokenizer library
once per pair and remembered.

No piece joins a visible character to a following space, so words are independent: each distinct
word is solved once per worker and a text's table is the concatenation of its words' tables.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxflow.llm.common import read_table, tokenizer_file

TOKEN_LIMIT = 4096
#: Distinct words a worker remembers before it starts afresh; about 150 MB.
WORDS_REMEMBERED = 600_000
#: Words longer than this are solved but not remembered.
LONGEST_REMEMBERED = 200

_SPACE = "▁"
_WORD_BREAK = re.compile(f"(?<=[^ {_SPACE}]) ")


class PrefixCounter:
    """Token counts of all prefixes of a text, for one sentencepiece byte-pair model."""

    def __init__(self, model: bytes):
        self._library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self._library.get_piece_size()
        ordinary = [i for i in range(size) if not (self._library.is_control(i) or self._library.is_unknown(i)
                                                   or self._library.is_byte(i) or self._library.is_unused(i))]
        # For each piece, whether it stays apart from a token before it, as far as that was asked.
        self._apart: dict[str, dict[str, bool]] = {self._library.id_to_piece(i): {"": True} for i in ordinary}
        self._longest = max(map(len, self._apart))
        self._words: dict[str, bytes] = {}

    def _stays_apart(self, left: str, piece: str) -> bool:
        # The line feed has no piece of its own, so nothing joins across it.
        text = "\n" + (left + piece).replace(_SPACE, " ")
        return self._library.encode(text, out_type=str)[2:] == [left, piece]

    def _solve(self, word: str) -> bytes:
        """Changes of the count along a word: first for the space before it, then per character."""
        text = _SPACE + word.replace(" ", _SPACE)
        pieces, longest = self._apart, self._longest
        counts, last, steps, before = [0], [""], [], 0
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                piece = text[start:end]
                if piece in pieces:
                    known, left = pieces[piece], last[start]
                    if left not in known:
                        known[left] = self._stays_apart(left, piece)
                    if known[left]:
                        count = counts[start] + 1
                        break
            else:  # A character outside the vocabulary becomes one token per UTF-8 byte.
                piece, count = "", before + len(text[end - 1].encode())
            steps.append((count - before) & 255)
            counts.append(count)
            last.append(piece)
            before = count
        return bytes(steps)

    def _word(self, word: str) -> bytes:
        table = self._words.get(word)
        if table is None:
            table = self._solve(word)
            if len(word) <= LONGEST_REMEMBERED:
                if len(self._words) >= WORDS_REMEMBERED:
                    self._words.clear()
                self._words[word] = table
        return table

    def steps(self, text: str) -> bytes:
        """Signed bytes, one per character: how much the token count changes with it."""
        if not text:
            return b""
        plain = text[0] != " " and "  " not in text and _SPACE not in text
        words = text.split(" ") if plain else _WORD_BREAK.split(text)
        known, solve = self._words.get, self._word
        table = b"".join([known(word) or solve(word) for word in words])
        # The tokenizer puts a space before the text; its count belongs to the first character.
        return bytes([(table[0] + table[1]) & 255]) + table[2:]


@functools.lru_cache(maxsize=2)
def _counter(model: bytes) -> PrefixCounter:
    return PrefixCounter(model)


def prefix_token_steps(text: Column, model_path: str) -> Column:
    """Struct of `n_tokens` and `steps`, the table of prefix counts, for each text (null: empty).

    `steps` holds one signed byte per character; the sum of the first k is the exact number of
    tokens of the first k characters. Texts may be of any length.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("n_tokens long, steps binary")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = _counter(model)
        for texts in batches:
            tables = [counter.steps(t or "") for t in texts]
            yield pd.DataFrame({"n_tokens": [int(np.frombuffer(t, np.int8).sum(dtype=np.int64)) for t in tables],
                                "steps": tables})

    return count(text)


@F.pandas_udf(T.LongType())
def tokens_of_prefix(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Tokens of the first `n_chars` characters, read from the table; null stays null."""
    return pd.Series([None if s is None or pd.isna(n) else int(np.frombuffer(s, np.int8)[: max(0, int(n))].sum(dtype=np.int64))
                      for s, n in zip(steps, n_chars)], dtype="Int64")


@F.pandas_udf(T.LongType())
def prefix_within_budget(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest prefix with at most `budget` tokens, read from the table."""
    def longest(table: bytes, most: int) -> int:
        counts = np.cumsum(np.frombuffer(table, np.int8), dtype=np.int64)
        fitting = np.flatnonzero(counts <= most)
        return int(fitting[-1]) + 1 if len(fitting) else 0

    return pd.Series([None if s is None or pd.isna(b) else longest(s, int(b)) for s, b in zip(steps, budget)],
                     dtype="Int64")


def token_counts(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: UTF-8 bytes, tokens, whether they exceed `limit`, and the prefix table.

    Every row of `docs` gives one row, repeated ids included. A null text counts as empty. Only
    `doc_id` and `text` are read, so other columns never clash with the result's.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          prefix_token_steps(F.col("text"), model_path).alias("count"))
    return counted.select("doc_id", "n_bytes", "count.n_tokens", (F.col("count.n_tokens") > limit).alias("over_limit"),
                          F.col("count.steps").alias("prefix_steps"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents for the 32k-piece model, with those over 4,096 marked."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return token_counts(read_table(spark, folder, "documents"), model).drop("prefix_steps")
