"""Token counts of unigram tokenizers without building the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text in one pass.
A table over the text's positions carries the best score so far and the number
of pieces on that path, so the count is known as soon as the end is reached.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.pieces import SPACE, PieceVocabulary
from tallyflow.llm.text import text_slices, worker_value

#: Parts of texts whose counts a worker remembers.
REMEMBERED = 300_000


class PieceCounter:
    """Counts pieces on the best path through a text (Viterbi).

    Of paths with equal scores the one whose last piece begins first wins, as
    in the tokenizer, which replaces a path only by a better one. A character
    that no piece equals costs ten more than the worst piece and counts as its
    UTF-8 bytes."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        from ahocorasick import Automaton

        self.automaton = Automaton()
        for piece, (_, score) in vocabulary.scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece in vocabulary.scores if len(piece) == 1}
        self.unknown = min(score for _, score in vocabulary.scores.values()) - 10
        self.cut = vocabulary.parts
        self.known: dict[str, int] = {"\n": 1}

    def part(self, part: str) -> int:
        """Pieces of one part of a text."""
        text = part.replace(" ", SPACE)
        best: list[float | None] = [0.0] + [None] * len(text)
        pieces = [0] * (len(text) + 1)
        reached = 0
        for end, (size, score) in self.automaton.iter(text):
            end += 1
            while reached < end - 1:
                reached += 1
                self._unknown(text, reached, best, pieces)
            start = end - size
            if best[start] is not None and (best[end] is None or best[start] + score > best[end]):
                best[end], pieces[end] = best[start] + score, pieces[start] + 1
        while reached < len(text):
            reached += 1
            self._unknown(text, reached, best, pieces)
        return pieces[-1]

    def _unknown(self, text: str, end: int, best: list[float | None], pieces: list[int]) -> None:
        """Consider, once all pieces that end here are seen, the character alone."""
        char = text[end - 1]
        if char not in self.single:
            score = best[end - 1] + self.unknown
            if best[end] is None or score > best[end]:
                best[end], pieces[end] = score, pieces[end - 1] + len(char.encode())

    def count(self, text: str) -> int:
        """Pieces of a whole text."""
        total, known = 0, self.known
        for part in self.cut(text.replace(SPACE, " ")):
            n = known.get(part)
            if n is None:
                n = self.part(part)
                if len(known) < REMEMBERED:
                    known[part] = n
            total += n
        return total


def count_pieces(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The number of tokens of every row of ``docs`` under the unigram
    vocabulary in the file ``model``: id, n_tokens and n_chars.

    Null and empty texts have no tokens, repeated rows each get a row, and
    further columns of ``docs`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_value(("counter", model), lambda: PieceCounter(PieceVocabulary(model)))
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(counter.count, texts), pa.int64()), pa.array(map(len, texts), pa.int64())],
                ["id", "n_tokens", "n_chars"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(count, f"id {kind}, n_tokens bigint, n_chars bigint").withColumnRenamed("id", id_column)
