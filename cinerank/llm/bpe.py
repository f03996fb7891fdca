"""Byte-pair encoding with the vocabulary files of the ``tokenizers`` library, several times faster.

``tokenizers`` needs most of its time for words it has not seen yet. ``tiktoken`` merges
the same pairs by a table of ranks, which a vocabulary file holds as well: ids were given
in the order in which pairs were learned.
"""

from __future__ import annotations

import json

import tiktoken

# How byte-level vocabularies split text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as they are in Latin-1, and the rest as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_ranks(path: str, word_end: bytes = b"") -> tuple[dict[bytes, int], dict[str, int]]:
    """(id of each token's bytes, id of each special token) of a vocabulary file.

    ``word_end`` is written for the mark that some vocabularies put at the end of a word.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {token["content"]: token["id"] for token in described["added_tokens"]}
    mark, byte = described["model"]["end_of_word_suffix"] or "", _byte_of_character()
    ranks = {}
    for token, id_ in described["model"]["vocab"].items():
        if token not in special:
            ends = bool(mark) and token.endswith(mark)
            ranks[bytes(byte[c] for c in (token[:-len(mark)] if ends else token)) + word_end * ends] = id_
    return ranks, special


def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a byte-level vocabulary without a mark for the end of a word."""
    ranks, special = read_ranks(path)
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)
