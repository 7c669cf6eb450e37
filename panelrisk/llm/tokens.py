"""Token ids of texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from functools import lru_cache

CACHED_CHARACTERS = 16 << 20
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
"""Pre-tokenizer settings under which a text may be cut at spaces."""
# Letters of the Latin, Greek and Cyrillic blocks, which every Unicode version in use agrees on.
END_OF_BLOCKS = 0x500
LETTERS = re.compile(f"[{''.join(c for c in map(chr, range(END_OF_BLOCKS)) if c.isalpha())}]+")


def byte_characters() -> str:
    """How byte-level vocabularies write each byte: visible Latin-1 characters as they are, the others from U+0100 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return "".join(chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256))


class WordIds(dict):
    """The ids of words that follow a space, found when first asked for; None for what can't be cut off.

    The vocabulary's word pattern ends a token where a run of letters ends. So the letters
    that a word begins with and the rest of it are encoded apart, and words that differ
    in punctuation alone share their letters' ids.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.bytes = byte_characters()
        self.rests: dict[str, bytes] = {"": b""}
        self.room = CACHED_CHARACTERS

    def whole(self, text: str) -> bytes:
        """The ids of any text as little-endian unsigned 32-bit integers."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes | None:
        if self.room < 0:
            self.clear()
            self.rests, self.room = {"": b""}, CACHED_CHARACTERS
        self.room -= len(word)
        letters = LETTERS.match(word)
        rest = word[letters.end():] if letters else word
        if not word or word[0].isspace():
            ids = None
        elif not letters or (rest and ord(rest[0]) >= END_OF_BLOCKS):
            ids = self.whole(f" {word}")
        elif rest:
            if rest not in self.rests:
                self.room -= len(rest)
                self.rests[rest] = self.whole(rest)
            after = self.rests[rest]  # the lookup below may empty the cache
            ids = self[letters[0]] + after
        else:
            written, _ = charmap_decode(f" {word}".encode(), "strict", self.bytes)
            found = [token.id for token in self.model.tokenize(written)]
            ids = struct.pack(f"<{len(found)}I", *found)
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Byte-level BPE never merges across a space that stands before a visible character,
    so a text may be cut there and the ids of its words joined. A text where a space
    stands before other white space or at the end is encoded whole, and so is one that
    contains an added token. Vocabularies with other rules for words get whole texts only.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.known = WordIds(self.tokenizer)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = self.tokenizer.pre_tokenizer
        rules = json.loads(splitter.__getstate__()) if splitter else {}
        self.by_words = self.tokenizer.normalizer is None and {k: rules.get(k) for k in BYTE_LEVEL} == BYTE_LEVEL

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        for text in texts:
            if not self.by_words or any(token in text for token in self.added):
                yield self.known.whole(text)
                continue
            first, *words = text.split(" ")
            ids = list(map(self.known.__getitem__, words))
            yield self.known.whole(text) if None in ids else self.known.whole(first) + b"".join(ids)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of this process; tasks that run in it one after another share its words."""
    return Encoder(vocabulary)


def default_vocabulary() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
