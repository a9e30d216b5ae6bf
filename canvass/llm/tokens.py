"""Token ids of texts by a public byte-pair vocabulary in the tiktoken rank format."""

from __future__ import annotations

import base64
import json
import os
import re
from dataclasses import dataclass, field

import tiktoken

# How the vocabulary's texts are split before pairs are merged; part of its format.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
# White space as SPLIT means it. Matching its look-ahead on a long run of it needs more stack than there is.
LONG_BLANKS = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def byte_level_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizer:
    """Carries the vocabulary, each token's bytes and rank, to the tasks, which build the encoder once each.

    ``end_id``, the first id after the vocabulary, ends each document.
    """

    ranks: dict[bytes, int]
    _encoders: dict[str, tiktoken.Encoding] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """From a rank file; without a path, the one in the folder that TOKENIZER_DIR names."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError("give the path of a tiktoken rank file, or set TOKENIZER_DIR")
            path = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
        with open(path, "rb") as f:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})

    @classmethod
    def from_json(cls, path: str) -> Tokenizer:
        """From a byte-level vocabulary in JSON whose ids follow the order of its merges; special tokens stay out."""
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        alphabet, special = byte_level_alphabet(), {t["content"] for t in content["added_tokens"]}
        vocabulary = content["model"]["vocab"].items()
        return cls({bytes(alphabet[c] for c in token): i for token, i in vocabulary if token not in special})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "_encoders": {}}

    def _encoder(self, split: str) -> tiktoken.Encoding:
        if split not in self._encoders:
            self._encoders[split] = tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=self.ranks, special_tokens={})
        return self._encoders[split]

    @property
    def encoder(self) -> tiktoken.Encoding:
        return self._encoder(SPLIT)

    @property
    def end_id(self) -> int:
        return self.encoder.max_token_value + 1

    def encode(self, text: str) -> list[int]:
        """The text's ids. Very long runs of white space are encoded apart, which gives the same ids."""
        ids, at = [], 0
        for run in LONG_BLANKS.finditer(text):
            # The last blank before other text belongs to what follows.
            end = run.end() - (run.end() < len(text))
            ids += self.encoder.encode_ordinary(text[at : run.start()])
            ids += self._encoder(r"\s+").encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.encoder.encode_ordinary(text[at:]) if at else self.encoder.encode_ordinary(text)

    def ids(self, text: str | None) -> list[int]:
        """The text's ids, then ``end_id``; a NULL or empty text gives no ids at all."""
        return [*self.encode(text), self.end_id] if text else []
