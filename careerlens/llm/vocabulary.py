"""Pieces of a word-based tokenizer file that the token operators share.

The tokenizer's text rules (normalisation, splitting into words) never look
across ASCII white space, so a text can be cut there and each distinct chunk
handled once per worker.
"""

from __future__ import annotations

import string
from unicodedata import is_normalized

from tokenizers import Tokenizer

WORD_END = "</w>"
#: Chunks a worker remembers before it starts afresh; only speed depends on it.
REMEMBERED_CHUNKS = 170_000
#: How byte-level tokenizers write each byte as a character: visible Latin-1
#: characters stand for themselves, the other bytes take the code points from 256 on.
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_CHARACTERS = dict(zip((b for b in range(256) if b not in VISIBLE), range(256, 512)))


def split_chunks(text: str | None) -> list[bytes]:
    """A text's stretches between ASCII white space, as UTF-8."""
    return text.encode("utf-8", "replace").split() if text else []


class WordCutter:
    """Cuts a chunk into the words that the tokenizer's merges start from."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def has_special(self, chunk: str) -> bool:
        """Whether a special token's text stands in the chunk."""
        return "<" in chunk and any(s in chunk for s in self.special)

    def encode_whole(self, chunk: str) -> list[int]:
        return self.tokenizer.encode(chunk, add_special_tokens=False).ids

    def words(self, chunk: str) -> list[str]:
        """The chunk's words in byte-level characters.

        Most chunks are letters with ASCII punctuation around them, and are
        cut right here; any other goes through the tokenizer's own steps.
        """
        core = chunk.strip(string.punctuation)
        if core.isalpha() and "'" not in chunk and "\u03a3" not in core and is_normalized("NFC", chunk):
            at = chunk.index(core)
            before, after, word = chunk[:at], chunk[at + len(core):], core.lower()
            if not word.isascii():
                if not word.isalpha():
                    return self._library_words(chunk)
                word = word.encode("utf-8").decode("latin-1").translate(BYTE_CHARACTERS)
            return [w for w in (before, word, after) if w]
        return self._library_words(chunk)

    def _library_words(self, chunk: str) -> list[str]:
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def merge(self, word: str) -> list[int]:
        """The ids of one word, by the tokenizer's own merges."""
        return [token.id for token in self.model.tokenize(word)]

    def whole_words(self) -> list[str]:
        """The words that the vocabulary holds whole: the frequent words of
        the text it was made from."""
        return sorted(t[: -len(WORD_END)] for t in self.tokenizer.get_vocab(with_added_tokens=False)
                      if t.endswith(WORD_END) and len(t) > len(WORD_END))
