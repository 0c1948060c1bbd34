"""Fast encoding with a word-level BPE tokenizer file.

Corpora repeat their words, and this kind of tokenizer never merges across white space.
So a worker encodes each white-space separated piece once, remembers its ids, and puts a
text together from them. Texts with characters whose splitting or lower-casing Python and
the tokenizer might see differently go to the tokenizer whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

#: Bytes that a worker spends on words it remembers, those that a word takes besides its
#: letters and ids, and letters up to which it is worth remembering.
_MEMORY, _ENTRY, _LONGEST = 100_000_000, 200, 60
#: Characters of text that are looked at together, and new words encoded as one line.
_TOGETHER, _LINE = 500_000, 200
#: The start of special tokens, and control characters that only Python takes for white space.
_UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
#: Marks that end a token of their own behind a letter or digit.
_MARKS = ".,;:!?|*#%$&"


class WordEncoder:
    """``encode(texts)`` gives each text's ids, as the tokenizer does without special tokens."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._last = np.zeros(self.vocabulary, bool)
        self._last[[i for word, i in self._tokenizer.get_vocab().items() if word.endswith("</w>")]] = True
        self._known: dict[str, bytes] = {}
        self._free = _MEMORY

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as 32-bit numbers."""
        return (array("I", x.ids).tobytes() for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _spelled(self, words: list[str]) -> dict[str, bytes]:
        """The ids of words of letters only, each of which ends with an id that says so."""
        lines = [" ".join(words[i:i + _LINE]) for i in range(0, len(words), _LINE)]
        raw = b"".join(self._ids(lines))
        ends = (4 * np.flatnonzero(self._last[np.frombuffer(raw, np.uint32)]) + 4).tolist()
        if len(ends) != len(words):
            return dict(zip(words, self._ids(words)))
        return {word: raw[a:b] for word, a, b in zip(words, [0, *ends], ends)}

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of new words; those with marks behind them are put together."""
        stems = {x: stem for x in words if (stem := x.rstrip(_MARKS)) != x and stem[-1:].isalnum()}
        parts = words.difference(stems).union(stems.values(), {x[len(stem):] for x, stem in stems.items()})
        new = parts.difference(self._known)
        words = [x for x in new if x.isalpha()]
        others = list(new.difference(words))
        found = self._spelled(words) | dict(zip(others, self._ids(others)))
        self._known.update(found)
        marked = {x: self._known[stem] + self._known[x[len(stem):]] for x, stem in stems.items()}
        self._known.update(marked)
        return found | marked

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size > _TOGETHER:
                yield from self._encode(some)
                some, size = [], 0
        yield from self._encode(some)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        words = [x.lower().split() if _is_latin(x) and not any(c in x for c in _UNUSUAL) else None for x in texts]
        found = self._learn(set(chain.from_iterable(filter(None, words))).difference(self._known))
        for text, parts in zip(texts, words):
            raw = b"".join(self._ids([text]) if parts is None else map(self._known.__getitem__, parts))
            yield np.frombuffer(raw, np.uint32)
        for word in [x for x in found if len(x) > _LONGEST]:
            del self._known[word], found[word]
        self._free -= sum(map(len, found)) + sum(map(len, found.values())) + _ENTRY * len(found)
        if self._free < 0:
            # The usual words are soon learned again.
            self._known, self._free = {}, _MEMORY


def _is_latin(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for one tokenizer file."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
