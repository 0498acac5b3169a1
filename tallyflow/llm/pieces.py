"""A SentencePiece vocabulary, and how a text falls into independent parts."""

from __future__ import annotations

import re

SPACE = "▁"  # the character that stands for a space in pieces


class PieceVocabulary:
    """The pieces of a model file with their scores.

    No piece of such a vocabulary goes on after a word's end, and none holds a
    line feed. A text, with the space that the model puts before it, can
    therefore be cut before every run of spaces and around every line feed;
    the parts are segmented one by one, and equal parts only once."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.names = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(len(self.names)) if model.is_byte(i)}
        special = {i for i in range(len(self.names)) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.scores = {name: (i, model.get_score(i)) for i, name in enumerate(self.names) if i not in special}
        if len(self.bytes) < 256 or any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError("the vocabulary needs byte pieces, and pieces that stay within a word")
        self.cut = re.compile(" +[^ \n]*|[^ \n]+|\n")

    def parts(self, text: str) -> list[str]:
        """The parts of a text, spaces as they are; an empty text has none."""
        return self.cut.findall(" " + text) if text else []
