"""Byte-level tokenizer files, encoded by the faster of the two libraries that know them."""

from __future__ import annotations

import json
from collections.abc import Callable

#: How byte-level pre-tokenizers split a text.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters for themselves, the other bytes in order from U+0100 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def byte_level_encoder(definition: str, with_special: bool) -> tuple[Callable[[str], list[int]], dict[int, bytes]]:
    """A function from a text to its ids under a ``tokenizers`` file (its JSON text), and the
    bytes of each id.  ``with_special`` gives special strings inside a text their own ids."""
    import tiktoken

    parts = json.loads(definition)
    model, splitter = parts["model"], parts["pre_tokenizer"]
    if parts["normalizer"] or splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or not splitter["use_regex"]:
        raise ValueError("only plain byte-level encodings are supported")
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    if any(token["lstrip"] or token["rstrip"] or " " in token["content"] for token in parts["added_tokens"]):
        raise ValueError("special strings that take up white space are not supported")
    merges = ["".join(merge) if isinstance(merge, list) else merge.replace(" ", "") for merge in model["merges"]]
    order = [model["vocab"][merged] for merged in merges]
    if order != sorted(order):
        raise ValueError("only vocabularies in the order of their merges are supported")
    symbols = byte_symbols()
    ranks = {bytes(map(symbols.__getitem__, token)): number
             for token, number in model["vocab"].items() if token not in special}
    library = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        if with_special and any(content in text for content in special):
            return library.encode(text, allowed_special="all")
        return library.encode_ordinary(text)

    return encode, {number: token for token, number in ranks.items()}
