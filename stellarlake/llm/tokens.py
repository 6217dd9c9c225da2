"""Token ids of whole texts, each distinct word encoded once per worker."""

import os
import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

#: Id that ends every document.
END = 0
_WHITE_RUN = re.compile(r"\s\s")
_WORD_START = re.compile(r"(?=[ \n]\S)")
_PLAIN_WORD = re.compile(r"\n?\S+")


def default_tokenizer() -> str:
    """The vocabulary file ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def definition(path: str) -> str:
    """Content of a tokenizer file, which tasks get instead of a path that they may not have."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _in_text(word: str) -> str:
    return word if word[:1] == "\n" else " " + word


class _Words(dict):
    """Ids by word, as bytes. A word stands for itself after a space, or starts with a new line.

    Two generations of at most ``limit`` words bound the memory: words in use move to the new one.
    """

    def __init__(self, tokenizer: Tokenizer, limit: int = 600_000):
        super().__init__()
        self.encode, self.limit, self.older, self.new = tokenizer.encode, limit, {}, set()
        vocabulary = tokenizer.get_vocab()
        #: By id: does the token begin with a space or a new line, as byte-level vocabularies write them?
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[:1] in ("\u0120", "\u010a")]] = True

    def __missing__(self, word: str) -> bytes | str:
        """Ids from the older generation; a new word is noted and stands for its ids until it is encoded."""
        ids = self.older.get(word)
        if ids is None:
            self.new.add(word)
            return word
        self[word] = ids
        return ids

    def ids(self, words: list[str]) -> bytes:
        found = list(map(self.__getitem__, words))
        if self.new:
            self.learn()
            found = [self[x] if type(x) is str else x for x in found]
        return b"".join(found)

    def learn(self) -> None:
        """Encode the new words, all in one call, which takes half the time of a call for each.

        Each begins with the only white space in it, so its first token shows where it begins. Words
        with other white space are encoded on their own.
        """
        plain = [w for w in self.new if _PLAIN_WORD.fullmatch(w)]
        ids = self.encoded("".join(map(_in_text, plain)))
        starts = np.flatnonzero(self.opens[np.frombuffer(ids, np.uint32)])
        if len(starts) == len(plain):  # not if words next to each other make up an added token
            edges = [*(4 * starts).tolist(), len(ids)]
            self.update(zip(plain, map(ids.__getitem__, map(slice, edges, edges[1:]))))
            self.new.difference_update(plain)
        self.update((w, self.encoded(_in_text(w))) for w in self.new)
        self.new.clear()

    def encoded(self, text: str) -> bytes:
        return array("I", self.encode(text, add_special_tokens=False).ids).tobytes()

    def tidy(self) -> None:
        if len(self) > self.limit:
            self.older = self.copy()
            self.clear()


class Encoder:
    """Encodes texts as a byte-level BPE tokenizer does that splits texts before white space.

    Such a tokenizer never joins a space or new line that follows a non-space, or precedes one,
    with what stands before it, so texts can be cut there and the parts encoded on their own.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        #: Texts that are tokens of their own wherever they stand; they part what surrounds them.
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = _Words(self.tokenizer)

    def ids(self, text: str) -> bytes:
        """Unsigned 32-bit little-endian ids of a text, with the end id."""
        if any(t in text for t in self.added):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return array("I", [*ids, END]).tobytes()
        if _WHITE_RUN.search(text):
            start, *words = _WORD_START.split(text)
            words = [w[1:] if w[0] == " " else w for w in words]
        else:
            start, *words = text.replace("\n", " \n").split(" ")
        first = self.words.encoded(start)
        found = self.words.ids(words)
        self.words.tidy()
        return first + found + END.to_bytes(4, "little")


@lru_cache(1)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)
