"""Token ids of whole texts, with each frequent word encoded once per worker.

Byte-level and word-level BPE tokenizers never join what stands before a space
with what follows it, so a text's ids are those of its words one after another.
Words repeat far more often than texts do, so most of them come from memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from tokenizers import Tokenizer

#: Characters of words that a worker remembers. Beyond them it forgets the least used half.
REMEMBERED_CHARS = 6_000_000
#: Words in a text that is made of new ones. The library's time for a word grows with the text around it.
JOINED_WORDS = 100
#: White space before a space, a line break or the end of a text may form a token with it.
SPACE_RUN = re.compile(r"\s(?:[ \n]|\Z)")


# Spark runs as many tasks as there are cores, so threads of the library would only compete.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with these starts and sizes, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.arange(sizes.sum()) + np.repeat(starts - before, sizes)]


class WordMemory:
    """What ``learn`` has found out about words: a run of values for each, in every column.

    ``learn`` takes a list of new words and returns, by column, their values and how many each word has.
    """

    def __init__(self, learn: Callable[[list[str]], dict[str, tuple[np.ndarray, np.ndarray]]],
                 most_chars: int | None = None):
        self.learn, self.most_chars = learn, most_chars
        self.numbers, self.chars, self.uses = _Numbers(), 0, np.empty(0, np.int64)
        self.columns = learn([])

    def find(self, words: Iterable[str]) -> np.ndarray:
        """The number of each word, valid until the next call."""
        if self.chars > (self.most_chars or REMEMBERED_CHARS):
            self._forget()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, words), np.int64)
        new = [*islice(reversed(self.numbers), len(self.numbers) - known)][::-1]
        if new:
            self.chars += sum(map(len, new))
            self.columns = {name: tuple(map(np.concatenate, zip(self.columns[name], more)))
                            for name, more in self.learn(new).items()}
            self.uses = np.append(self.uses, np.zeros(len(new), np.int64))
        self.uses += np.bincount(numbers, minlength=len(self.uses))
        return numbers

    def take(self, column: str, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the numbered words, one after another, and how many each has."""
        values, sizes = self.columns[column]
        return take_runs(values, (np.cumsum(sizes) - sizes)[numbers], sizes[numbers]), sizes[numbers]

    def _forget(self) -> None:
        words = [*self.numbers]
        sizes = np.fromiter(map(len, words), np.int64)
        order = np.argsort(-self.uses, kind="stable")
        kept = np.sort(order[np.cumsum(sizes[order]) <= (self.most_chars or REMEMBERED_CHARS) // 2])
        self.columns = {name: self.take(name, kept) for name in self.columns}
        self.numbers = _Numbers((words[k], i) for i, k in enumerate(kept.tolist()))
        # Older uses count half, so that words of an earlier topic give way in time.
        self.chars, self.uses = int(sizes[kept].sum()), self.uses[kept] // 2


def spaced(word: str) -> str:
    """What a word stands for: itself after a space, or if it starts with white space, as it is.

    Only a line break counts as a part of the word; a space before the rest is left out.
    """
    return word[1:] if word[:1] == " " else word if word[:1] == "\n" else f" {word}"


def words_after_space(text: str) -> list[str]:
    """The words of a text before which a space stands; one piece if the words depend on each other."""
    return [f"  {text}"] if SPACE_RUN.search(f" {text}") else text.replace("\n", " \n").split(" ")


class TextEncoder:
    """Encodes texts with a tokenizer file, to the ids that the library gives for each whole text.

    Names of special tokens stand for those tokens, or with ``special=False`` for their letters.
    """

    def __init__(self, path: str, special: bool = True):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special
        self.names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.memory = WordMemory(self.learn)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` in one array, and the offset of each text, one more at the end."""
        words = [[t] if SPACE_RUN.search(t) or any(n in t for n in self.names) else t.replace("\n", " \n").split(" ")
                 for t in texts]
        for own in words:
            own[0] = f" {own[0]}"  # no space stands before a text
        ids, sizes = self.memory.take("ids", self.memory.find(chain.from_iterable(words)))
        return ids, np.append(0, np.cumsum(sizes))[np.cumsum([0, *map(len, words)])]

    def learn(self, words: list[str]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        """The ids of words. Most are encoded in few texts, as a call for each costs more than its ids."""
        alone = np.array([w[:1] == " " for w in words], bool)
        single = self.tokenizer.encode_batch_fast(
            [spaced(words[i]) for i in np.flatnonzero(alone)], add_special_tokens=False)
        ids, sizes = [np.array(x.ids, np.uint32) for x in single], [np.array([len(x.ids) for x in single], np.int64)]
        joined = [spaced(words[i]) for i in np.flatnonzero(~alone)]
        parts = [joined[i:i + JOINED_WORDS] for i in range(0, len(joined), JOINED_WORDS)]
        for part, found in zip(parts, self.tokenizer.encode_batch(["".join(p) for p in parts], add_special_tokens=False)):
            starts = np.fromiter(chain.from_iterable(found.offsets), np.int64)[::2]
            ends = np.searchsorted(starts, np.cumsum([*map(len, part)]))
            ids.append(np.array(found.ids, np.uint32))
            sizes.append(np.diff(ends, prepend=0))
        ids, sizes = np.concatenate([np.empty(0, np.uint32), *ids]), np.concatenate(sizes)
        place = np.empty(len(words), np.int64)
        place[np.concatenate([np.flatnonzero(alone), np.flatnonzero(~alone)])] = np.arange(len(words))
        return {"ids": (take_runs(ids, (np.cumsum(sizes) - sizes)[place], sizes[place]), sizes[place])}


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, with the words it has seen so far."""
    return TextEncoder(path)
