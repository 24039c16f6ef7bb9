"""Token ids of texts by a tokenizer file, remembering the ids of words already seen."""

from __future__ import annotations

import os
from array import array

import numpy as np

# Bytes of recent words and ids that one worker remembers, and again of those before them.
REMEMBERED_BYTES = 48 << 20
# Letters up to here, without the capital dotted I, have one lower-case letter and no other way to be written.
LAST_PLAIN_LETTER, DOTTED_I = "\u024f", "\u0130"
_encoders: dict[str, "WordEncoder"] = {}


def _byte_letters() -> dict[int, int]:
    """Byte-level tokenizers write printable bytes as themselves and the others as letters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: 256 + n for n, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()


def tokenizer_json(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word-level BPE file in ``TOKENIZER_DIR``.

    It is read where the job is planned and travels with the job's code.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts word by word.

    This equals encoding whole texts for word-level BPE: tokens never cross white
    space, white space itself is dropped, letters are lower-cased, and a run of
    letters is encoded apart from the punctuation after it.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0
        written = np.arange(max(self.tokenizer.get_vocab().values(), default=0) + 1, dtype="<u4").tobytes()
        self.written_ids = [written[i : i + 4] for i in range(0, len(written), 4)]

    def _remember(self, word: bytes, ids: bytes) -> bytes:
        self.ids[word] = ids
        self.size += len(word) + len(ids) + 130
        return ids

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words, each run of letters once; plain letters need only the tokenizer's merge rules."""
        known, older, remember, whole, joined = self.ids, self.older, self._remember, set(), []
        merge, written_ids = self.tokenizer.model.tokenize, self.written_ids
        for word in words:
            if word in older:
                remember(word, older[word])
                continue
            stem = word.rstrip(b".,;:!?")
            tail = word[len(stem) :]
            if tail and tail not in known:
                whole.add(word)
                continue
            if stem.isalpha():  # of bytes, this takes A-Z and a-z only
                small = stem.lower()
                ids = known.get(small) or remember(small, b"".join([written_ids[token.id] for token in merge(small.decode())]))
                if small != word:
                    remember(word, ids + known[tail] if tail else ids)
                continue
            letters = stem.decode()
            if not letters.isalpha():
                whole.add(word)
                continue
            if max(letters) <= LAST_PLAIN_LETTER and DOTTED_I not in letters:
                stem = letters.lower().encode()
                if stem not in known:
                    written = stem.decode("latin-1").translate(BYTE_LETTERS)
                    remember(stem, b"".join([written_ids[token.id] for token in merge(written)]))
            elif stem not in known:
                whole.add(stem)
            if stem != word:
                joined.append((word, stem, tail))
        rest = list(whole)
        for word, item in zip(rest, self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)):
            remember(word, array("I", item.ids).tobytes())
        for word, stem, tail in joined:
            remember(word, known[stem] + known[tail] if tail else known[stem])

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if self.size > REMEMBERED_BYTES:
            self.older, self.ids, self.size = self.ids, {}, 0
        if not self.ids:
            self.ids = {mark.encode(): np.array(self.tokenizer.encode(mark, add_special_tokens=False).ids, "<u4").tobytes() for mark in ".,;:!?"}
        split = [(text or b"").split() for text in texts]
        if new := set().union(*split).difference(self.ids):
            self._learn(new)
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]

    def sentence_ends(self) -> np.ndarray:
        """For every id whether it is a mark that ends sentences."""
        ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        ends[[self.tokenizer.encode(mark, add_special_tokens=False).ids[-1] for mark in ".!?"]] = True
        return ends


def encoder_for(definition: str) -> WordEncoder:
    """This worker's encoder for a tokenizer definition."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]
