"""Token ids of whole columns of texts, encoding each different word once.

A text is the sequence of its words, and neither vocabulary merges across a space
that a visible character follows.  So a batch's words are made unique first, looked
up among those seen before, and only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pieces remembered in each Python worker, at about 200 bytes each.
CACHE_ENTRIES = 450_000

# A space before anything but a letter, digit or ASCII sign may belong to the piece before it.
_UNSAFE_SPACE = r" ([^\p{L}\p{N}!-~]|$)"
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN = re.compile(rf" ?[{_LETTERS}.,\n]+")
_PIECES = re.compile(rf" ?(?:[{_LETTERS}]+|[.,]+)|\n")
_SAMPLE = " Ab, cd.\nÉf gh,\nij"


class Encoder:
    """Token ids as the ``tokenizers`` library gives them, without added special tokens.

    The strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.known: dict[str, bytes] = {}
        self.letters = self._letters()
        self.plain = self.letters is not None and self._by_pieces(_SAMPLE) == array("I", self._whole([_SAMPLE])[0]).tobytes()

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _split(self, text: str) -> str:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _letters(self) -> dict[int, str] | None:
        """How the tokenizer writes each plain character inside a piece."""
        if self.tokenizer.pre_tokenizer is None:
            return None
        plain = [c for c in map(chr, range(256)) if re.match(rf"[{_LETTERS}.,\n]", c)]
        return {ord(c): self._split(c) for c in plain} | {ord(" "): self._split(" a")[: -len(self._split("a"))]}

    def _by_pieces(self, word: str) -> bytes:
        """Ids of a word of plain letters, commas, full stops and single line ends."""
        known, ids = self.known, []
        for piece in _PIECES.findall(word):
            found = known.get(piece)
            if found is None:
                written = piece.translate(self.letters)
                found = array("I", [t.id for t in self.tokenize(written)]).tobytes() if written else b""
                known[piece] = found
            ids.append(found)
        return ids[0] if len(ids) == 1 else b"".join(ids)

    def _ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as the bytes of 32-bit integers."""
        if len(self.known) > CACHE_ENTRIES:
            self.known.clear()
        known, plain = self.known, _PLAIN.fullmatch
        found = list(map(known.get, words))
        other = []
        for i, ids in enumerate(found):
            if ids is None:
                word = words[i]
                if self.plain and plain(word) and "\n\n" not in word:
                    found[i] = self._by_pieces(word)
                else:
                    other.append(i)
        if other:
            for i, ids in zip(other, self._whole([words[i] for i in other])):
                known[words[i]] = found[i] = array("I", ids).tobytes()
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin, and the end."""
        texts = pc.fill_null(texts, "")
        unsafe = pc.match_substring_regex(texts, _UNSAFE_SPACE).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(pc.if_else(pa.array(unsafe), "", texts), " ")
        count = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(count) - count
        coded = words.flatten().dictionary_encode()
        code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        # A text's first word has no space before it; an unsafe text is one word.
        starts = coded.dictionary.take(pa.array(code[first])).to_pylist()
        for i in np.flatnonzero(unsafe).tolist():
            starts[i] = None
        whole = iter(self._whole([texts[i].as_py() for i in np.flatnonzero(unsafe).tolist()]) if unsafe.any() else [])
        inner = self._ids(_after_space(coded.dictionary))
        outer = iter(self._ids([w for w in starts if w is not None]))
        known = inner + [array("I", next(whole)).tobytes() if w is None else next(outer) for w in starts]
        code[first] = len(inner) + np.arange(len(first))

        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        begin = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(known), np.uint32)
        length = sizes[code]
        end = np.cumsum(length)
        ids = flat[np.repeat(begin[code] - end + length, length) + np.arange(end[-1] if len(end) else 0)]
        return ids, np.concatenate(([0], end[first + count - 1])) if len(first) else np.zeros(1, np.int64)


def _after_space(words: pa.Array) -> list[str]:
    """Each word with a space before it; one long string is split faster than words are fetched."""
    if not len(words):
        return []
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), "\0 ")[0].as_py()
    found = (" " + joined).split("\0")
    return found if len(found) == len(words) else [" " + w for w in words.to_pylist()]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
