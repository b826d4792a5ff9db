"""Byte-level BPE encoding with a public vocabulary."""

from __future__ import annotations

import json

import tiktoken

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_alphabet() -> dict[str, int]:
    """Printable stand-in of each byte in the vocabulary's token strings."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteLevelBpe:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``tokenizer`` is the content of a tokenizer's JSON file.  Where a text
    holds the string of one of its added tokens, such as ``<|endoftext|>``,
    that token's id stands for it.
    """

    def __init__(self, tokenizer: str):
        read = json.loads(tokenizer)
        added = {t["content"]: t["id"] for t in read.get("added_tokens", ())}
        alphabet = byte_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in read["model"]["vocab"].items() if token not in added}
        self._encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
