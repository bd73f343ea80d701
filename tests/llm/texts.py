"""Test helpers for generating and perturbing synthetic text."""

from __future__ import annotations

import random
import re
from itertools import product

from pyspark.sql import DataFrame

SYLLABLES = "ba de fi go hu ka lé mi no pu ra se tü vo wy zo".split()
SHORT_WORDS = "a an as at by in is it of on the to".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def index_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


class Writer:
    """Generates reproducible synthetic text from a seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(syllables) for syllables in product(SYLLABLES, repeat=3)
        ]

    def words(self, count: int) -> list[str]:
        word_lists = self.random.choices(
            [SHORT_WORDS, self.vocabulary], [1, 3], k=count
        )
        return [self.random.choice(word_list) for word_list in word_lists]

    def sentence(self, num_words: int) -> str:
        return " ".join(self.words(num_words)).capitalize() + "."

    def prose(self, num_lines: int = 4, words_per_line: int = 15) -> str:
        return "\n".join(self.sentence(words_per_line) for _ in range(num_lines))

    def reworded(self, text: str, num_replacements: int) -> str:
        """Replace randomly chosen words and return the text as a single line."""
        tokens = words(text)
        for index in self.random.sample(range(len(tokens)), num_replacements):
            tokens[index] = self.random.choice(self.vocabulary)
        return " ".join(tokens)

    def mistyped(self, line: str, num_edits: int, alphabet: str = "abé😀") -> str:
        """Apply random character substitutions, insertions and deletions to the line."""
        for _ in range(num_edits):
            index = self.random.randint(0, len(line))
            deleted, inserted = self.random.choice([(1, 1), (0, 1), (1, 0)])
            line = (
                line[:index]
                + self.random.choice(alphabet) * inserted
                + line[index + deleted :]
            )
        return line

    def junk(self, kind: int) -> str:
        """Generate low-quality text: all-caps, symbol-heavy, pipe-delimited or repetitive."""
        tokens = self.words(60)
        return [
            " ".join(f"{word.upper()}!!" for word in tokens),
            " ".join(word + self.random.choice("#*$") * 3 for word in tokens),
            " | ".join(word for word in tokens if len(word) > 3),
            " ".join(word for word in tokens[:8] for _ in range(7)),
        ][kind % 4]
