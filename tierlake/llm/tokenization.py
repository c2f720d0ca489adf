"""Token ids of whole texts, with a cache of the words seen so far.

Both kinds of vocabulary files split a text at white space before they merge, so
a word has the same ids wherever it stands.  Each Python worker keeps the ids of
the words it has met and asks the tokenizers library only for new ones.  Texts
with unusual white space go to the library whole.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

# White space that a split at single spaces and line ends can't take apart.
LONG_GAP = re.compile(r"\s{3}|\s\s$")
CLOSING = ".,;:!?"
START = "\x00"  # marks the first word of a text, which no space precedes


def byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies use for bytes: printable Latin-1
    characters stand for themselves, all others for 256 onwards."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in plain else chr(next(others)) for b in range(256)}


class CachedTokenizer(dict):
    """Maps words to numbers; ``encode`` gives the ids of texts."""

    def __init__(self, path: str, most_words: int = 800_000) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            self.spaced = json.load(file)["normalizer"] is None  # a word's token holds the space before it
        self.letters, self.most_words = byte_letters(), most_words
        self.forget()

    def marks(self, text: str) -> list[int]:
        """Ids of punctuation after a word, or of a line end."""
        if text not in self.known_marks:
            self.known_marks[text] = self.whole(text)
        return self.known_marks[text]

    def forget(self) -> None:
        self.clear()
        self.known_marks: dict[str, list[int]] = {}
        # Ids of all known words end to end, and where each word's begin and how
        # many they are (-1: the word needs its surroundings).
        self.flat, self.starts, self.lengths = array("I"), array("q"), array("q")

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> int:
        found = self.word_ids(word)
        self[word] = at = len(self.starts)
        self.starts.append(len(self.flat))
        self.lengths.append(-1 if found is None else len(found))
        self.flat.extend(found or ())
        return at

    def word_ids(self, word: str) -> list[int] | None:
        """Ids of a word with the gap before it; None if white space clings to it."""
        gap = word[:1] if word[:1] in (START, "\n") else " "
        core = word if gap == " " else word[1:]
        letters = core.rstrip(CLOSING)
        if letters.isalpha():
            if core != word or core == letters:
                found = self.letter_ids(letters, gap == " ")
            else:
                at = self[letters]
                found = self.flat[self.starts[at]:self.starts[at] + self.lengths[at]].tolist()
            lead = self.marks("\n") if gap == "\n" else []
            return lead + found + (self.marks(core[len(letters):]) if core != letters else [])
        if core and (core[0].isspace() or core[-1].isspace()):
            return None
        return self.whole(gap.strip(START) + core)

    def letter_ids(self, letters: str, after_space: bool) -> list[int]:
        """Ids of a run of letters, which every vocabulary merges on its own."""
        if self.spaced:
            raw = " " + letters if after_space else letters
        else:
            raw = unicodedata.normalize("NFC", letters).lower()
            if "Σ" in letters or not raw.isalpha():  # its lower case depends on its place, or adds marks
                return self.whole(letters)
        return [t.id for t in self.model.tokenize(raw.encode().decode("latin-1").translate(self.letters))]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        if len(self) > self.most_words:
            self.forget()
        words = [(START + t).replace("\n", " \n").split(" ") for t in texts]
        counts = np.array([len(w) for w in words], np.int64)
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(words)), np.int64, int(counts.sum()))
        lengths, starts = np.array(self.lengths)[numbers], np.array(self.starts)[numbers]
        sizes = np.maximum(lengths, 0)
        before = np.cumsum(sizes) - sizes
        ids = np.array(self.flat, np.uint32)[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]
        ends = np.cumsum(counts)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        odd = np.add.reduceat(lengths < 0, ends - counts) > 0 if len(texts) else []
        return [np.array(self.whole(t), np.uint32) if bad or START in t or self.uneven(t)
                else ids[edges[e - n]:edges[e]] for t, n, e, bad in zip(texts, counts, ends, odd)]

    def uneven(self, text: str) -> bool:
        """Whether runs of white space need the tokenizer's own view of them."""
        return self.spaced and (any(g in text for g in ("  ", " \n", "\n ", "\n\n")) and bool(LONG_GAP.search(text)))


@lru_cache(maxsize=1)
def tokenizer_for(path: str) -> CachedTokenizer:
    """One tokenizer for each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return CachedTokenizer(path)


def encoded(texts: list[str | None], path: str, end_id: int, block: int = 1_000_000) -> Iterator[np.ndarray]:
    """Ids of each text followed by ``end_id``; a null text is an empty one.
    Texts are taken in blocks of about ``block`` characters, to bound memory."""
    tokenizer, part, size = tokenizer_for(path), [], 0
    for i, text in enumerate(texts):
        part.append(text or "")
        size += len(part[-1])
        if size >= block or i == len(texts) - 1:
            for ids in tokenizer.encode(part):
                yield np.append(ids, np.uint32(end_id))
            part, size = [], 0


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
