"""Token counts of a unigram tokenizer, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that occurs in a word; a dynamic program over the word's
positions carries the best total score and the number of pieces that reach it. Words are independent, because
text is cut before every blank, so each task computes a word once and then looks it up.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import inf

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = "▁"
#: Score of an unknown character below that of the lowest piece.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with their scores; with ``byte_fallback`` an unknown character counts one token per UTF-8 byte."""

    pieces: tuple[tuple[str, float], ...]
    byte_fallback: bool
    lowest: float


def read_vocabulary(path: str) -> Vocabulary:
    """The ordinary pieces of a SentencePiece model file and the scores stated there."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
    return Vocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in ids if i not in special),
                      any(model.is_byte(i) for i in ids), min(model.get_score(i) for i in ids))


class Counter(dict):
    """Word to number of tokens, remembered for at most ``limit`` words."""

    def __init__(self, vocabulary: Vocabulary, limit: int = 1_500_000):
        super().__init__()
        self.limit, self.byte_fallback = limit, vocabulary.byte_fallback
        self.unknown = vocabulary.lowest - UNKNOWN_PENALTY
        self.characters = {piece for piece, _ in vocabulary.pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        # A line break that no piece holds is read as one byte, and so always parts what stands around it.
        self.cut_lines = self.byte_fallback and not any("\n" in piece for piece, _ in vocabulary.pieces)

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        line_start = self.cut_lines and word[:1] == "\n"
        part = word[1:] if line_start else BLANK + word
        count = self.pieces(part) if self.characters.issuperset(part) else self.pieces_with_unknown(part)
        self[word] = count = count + line_start
        return count

    def pieces(self, word: str) -> int:
        """Number of pieces on the best path; of equal scores the one whose last piece is longest wins."""
        best, count = [0.0] + [-inf] * len(word), [0] * (len(word) + 1)
        for last, (length, score) in self.automaton.iter(word):  # by end, longest first
            start = last + 1 - length
            score += best[start]
            if score > best[last + 1]:
                best[last + 1], count[last + 1] = score, count[start] + 1
        return count[-1]

    def pieces_with_unknown(self, word: str) -> int:
        """The same for a word with characters that are no piece: each may be read as an unknown one.

        Without byte fallback, unknown characters in a row are one token.
        """
        found = defaultdict(list)
        for last, match in self.automaton.iter(word):
            found[last + 1].append(match)
        best, count, unknown = [0.0], [0], [False]
        for end, character in enumerate(word, 1):
            options = [(best[end - length] + score, count[end - length] + 1, False) for length, score in found[end]]
            if character not in self.characters:
                tokens = len(character.encode("utf-8", "replace")) if self.byte_fallback else int(not unknown[-1])
                options.append((best[-1] + self.unknown, count[-1] + tokens, True))
            for column, value in zip((best, count, unknown), max(options, key=lambda option: option[0])):
                column.append(value)
        return count[-1]

    def text(self, text: str | None) -> int:
        """Tokens of a whole text; none for an empty or missing one."""
        if not text:
            return 0
        text = text.replace(BLANK, " ")
        parts = (text.replace("\n", " \n") if self.cut_lines else text).split(" ")
        return sum(map(self.__getitem__, parts[1:] if text[0] == " " else parts))


@lru_cache(maxsize=1)
def _counter(vocabulary: Vocabulary) -> Counter:
    """One counter for each Python worker, so that later tasks find the words of earlier ones."""
    return Counter(vocabulary)


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Column of the number of tokens of ``text``."""
    @F.pandas_udf("long")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.text(t) for t in texts], dtype="int64")
    return counts(text)


def document_tokens(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Tokens of every document: doc_id and tokens (0 for empty and missing texts).

    ``model_file`` is a SentencePiece model whose pieces and scores serve as the unigram vocabulary;
    by default ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = read_vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return docs.select("doc_id", token_count(F.col("text"), vocabulary).alias("tokens"))
