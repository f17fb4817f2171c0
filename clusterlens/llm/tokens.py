"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Words whose ids a worker process remembers before it starts afresh (about 160 bytes each), and their longest length.
KNOWN_WORDS, KNOWN_LENGTH = 900_000, 64


class Encoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    ``blanks`` says what the tokenizer does with a blank between two words:
    "dropped", or "leading" if it belongs to the word after it.  Both kinds
    never build a token across the start of such a unit, nor across the full
    stop or comma after a word, so the joined ids are those of the whole text.
    Texts with the string of an added token, such as an end-of-text mark, go to
    the library whole.  Remembering fewer words takes less memory and more time;
    the ids are the same.
    """

    def __init__(self, path: str, blanks: str, known_words: int = KNOWN_WORDS):
        self.known_words = known_words
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # each task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.lead = {"dropped": "", "leading": " "}[blanks]
        self.marks = dict(zip(".,", self.library([".", ","])))
        upper, lower = self.library(["A", "a"])
        self.folds = upper == lower
        first = {i: t[:1] for t, i in self.tokenizer.get_vocab().items()}
        self.opens = np.array([self.lead != "" and first.get(i) in ("Ġ", "Ċ") for i in range(max(first) + 1)])
        self.known: dict[str, bytes] = {}

    def library(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids straight from the library."""
        return [array("I", x.ids).tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def units(self, stems: list[str]) -> list[bytes]:
        """Ids of each stem, after its blank if blanks lead.

        A leading blank or line end shows in a unit's first token and in no other,
        so all stems go to the library as one text, which takes far less time.
        """
        texts = [s if s[:1] == "\n" else self.lead + s for s in stems]
        if self.lead and texts:
            whole = self.library(["".join(texts)])[0]
            at = np.flatnonzero(self.opens[np.frombuffer(whole, "<u4")]).tolist()
            if len(at) == len(texts) and at[0] == 0:
                return [whole[4 * a : 4 * b] for a, b in zip(at, [*at[1:], len(whole) // 4])]
        return self.library(texts)

    def learn(self, words: set[str]) -> None:
        """Remember the ids of new words; a mark at a word's end and its case cost nothing extra."""
        known, stems = self.known, {}
        for word in words:
            stem = word[:-1] if word[-1:] in self.marks and word[-2:-1].isalpha() else word
            stems[word] = stem.lower() if self.folds and stem.isascii() else stem
        new = [s for s in set(stems.values()) if s not in known]
        known.update(zip(new, self.units(new)))
        for word, stem in stems.items():
            if word != stem:
                cut = word[-1:] in self.marks and word[-2:-1].isalpha()
                known[word] = known[stem] + (self.marks[word[-1]] if cut else b"")

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a UTF-8 text as little-endian 32-bit numbers (none for null)."""
        if not text:
            return b""
        body = text.decode("utf-8", "replace")
        if any(mark in body for mark in self.added):
            return self.library([body])[0]
        flat = body.replace("\n", " ")
        if self.lead and " ".join(body.split()) != flat:  # a run of white space can be one token
            return self.library([body])[0]
        if len(self.known) > self.known_words:
            self.known.clear()
        words = (body.replace("\n", " \n") if self.lead else flat).split(" ")
        start = self.library([words.pop(0)])[0] if self.lead else b""
        found = list(map(self.known.get, words))
        if None in found:
            new = {w for w, ids in zip(words, found) if ids is None}
            self.learn(new)
            found = [self.known[w] if ids is None else ids for w, ids in zip(words, found)]
            for word in new:
                if len(word) > KNOWN_LENGTH:
                    del self.known[word]
        return start + b"".join(found)


@lru_cache(maxsize=2)
def encoder(path: str, blanks: str, known_words: int = KNOWN_WORDS) -> Encoder:
    """One encoder for each tokenizer file in a worker process."""
    return Encoder(path, blanks, known_words)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
