"""Token ids of whole texts, with words that were seen before looked up.

The tokenizer is a file of the ``tokenizers`` library whose pre-tokenizer never
joins text across white space. A text's ids are then those of its words, so
each distinct word is encoded once per worker.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORD_LIMIT = 400_000  # words remembered before the table starts anew
LONG_WORD = 64  # longer ones are not remembered


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves and the other bytes, in
    order, for the characters from U+0100 on.
    """
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit numbers."""

    END = b"\xff"  # stands for the word end; no UTF-8 text holds this byte

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.seen: dict[str, bytes] = {}
        model = json.loads(self.tokenizer.to_str())["model"]
        self.letters = None
        if model.get("end_of_word_suffix") == "</w>":
            self.letters = self._letter_runs(model["vocab"])

    def _letter_runs(self, vocab: dict[str, int]):
        """An encoder for single runs of letters, several times as fast.

        In this vocabulary an id is also the merge's rank, which is what the
        faster encoder goes by.
        """
        table, ranks = _byte_letters(), {}
        for token, i in vocab.items():
            body = token.removesuffix("</w>")
            if body and all(c in table for c in body) and not token.startswith("<|"):
                ranks[bytes(table[c] for c in body) + self.END * (body != token)] = i
        return tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})._core_bpe

    def _ids(self, word: str) -> list[int]:
        body = word.rstrip(".,")
        # In lower case, some letters become a letter and a mark, which are cut apart.
        if self.letters and body.isalpha() and max(body) < "ƀ" and (lower := body.lower()).isalpha() and len(word) - len(body) < 2:
            ids = self.letters.encode_single_piece(lower.encode() + self.END)
            return ids + self.letters.encode_single_piece(word[-1].encode() + self.END) if body != word else ids
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _word(self, word: str) -> bytes:
        ids = np.array(self._ids(word), "<u4").tobytes() if word else b""
        if len(word) <= LONG_WORD:
            if len(self.seen) >= WORD_LIMIT:
                self.seen.clear()
            self.seen[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        seen, new = self.seen.get, self._word
        return b"".join([ids if (ids := seen(w)) is not None else new(w) for w in (text or "").replace("\n", " ").split(" ")])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)
