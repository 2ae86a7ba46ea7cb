"""Byte-level tokenizers of a JSON file: ids of texts, and the bytes of each token."""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level tokenizers of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_by_letter() -> dict[str, int]:
    """The visible letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteLevelTokenizer:
    """Ids as the ``tokenizers`` library gives them without special tokens added, mostly from the faster ``tiktoken``."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        letters = _bytes_by_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
        self.file = tokenizer_file
        self.token_bytes = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}
        self.encoding = tiktoken.Encoding(tokenizer_file, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def _plain(self) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def ids(self, text: str, special: bool = True) -> np.ndarray:
        """Ids of a whole text. With ``special``, the strings of special tokens in it keep their meaning."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # a run of white space is too long for its pattern matcher
            self._plain.encode_special_tokens = not special
            return np.array(self._plain.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


@lru_cache(maxsize=2)
def byte_level_tokenizer(tokenizer_file: str) -> ByteLevelTokenizer:
    return ByteLevelTokenizer(tokenizer_file)
