"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one token that can end its encoding.  An
automaton over the vocabulary lists the tokens that end at each position; the one that may
follow the last token of the prefix before it is stored, and following these back from the
end of the word gives the ids that merging in rank order would give.

Two tokens may stand side by side if merging would never have joined pieces across their
border.  That is checked by undoing the merges next to the border, latest first.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from clicktrail.llm.rows import Remembered, map_texts

#: Control characters that ``str.split`` takes for white space and tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
#: Words of these characters keep their normal form, have simple lower-case letters and are
#: split by the second pattern as the library splits them, only faster.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PLAIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
PLAIN_RULES = {
    "normalizer": ["NFC", "Replace", "Lowercase"],
    "split": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
}
#: Words and pieces whose ids a worker remembers, at most; encoding them anew is the main cost.
KNOWN_WORDS = 400_000
#: Added to the last character of a word, whose symbol differs from that inside a word.
LAST = 0x1000


class BytePairCodec:
    """Encodes and decodes with the vocabulary of one ``tokenizers`` file (its JSON text).

    Character rules (normal form, case, splitting into words) are those of the file, applied
    by the library; the encoding itself is computed here.
    """

    def __init__(self, definition: str):
        import ahocorasick
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        model = parts["model"]
        suffix = model["end_of_word_suffix"] or ""
        if model["type"] != "BPE" or not suffix or parts["post_processor"] or parts["decoder"]:
            raise ValueError("only plain byte-pair encodings with word ends are supported")
        library = Tokenizer.from_str(definition)
        self._normalize = library.normalizer.normalize_str
        self._split = library.pre_tokenizer.pre_tokenize_str
        self._plain = PLAIN_RULES == {
            "normalizer": [step["type"] for step in parts["normalizer"].get("normalizers", [])],
            "split": parts["pre_tokenizer"]["pretokenizers"][0].get("pattern", {}).get("Regex"),
        }
        self._special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if any(re.search(r"\s", content) for content in self._special):
            raise ValueError("added tokens with white space are not supported")
        self._special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")"
        ) if self._special else None

        ids = model["vocab"]
        self.names = {number: token for token, number in ids.items()}
        self.names.update({number: content for content, number in self._special.items()})
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self._rank_of_pair = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[int, int] = {}
        for rank, (a, b) in enumerate(pairs):
            made = ids[a + b]
            self._parts.setdefault(made, (ids[a], ids[b]))
            self._rank.setdefault(made, rank)

        self._tokens = ahocorasick.Automaton()
        for token, number in ids.items():
            if not self._stands_alone(number):
                continue
            word_end = token.endswith(suffix) and token != suffix
            key = self._with_last(token[:-len(suffix)]) if word_end else token
            self._tokens.add_word(key, (len(key), number))
        self._tokens.make_automaton()
        self._byte_symbols = {
            chr(c): self._split(chr(c))[0][0] for c in range(0xDF, 0x100) if chr(c).islower()
        }
        self._borders = Remembered(lambda border: self._may_follow(*border))
        self._pieces = Remembered(self.encode_piece, KNOWN_WORDS)
        self._words = Remembered(self._encode_word, KNOWN_WORDS)

    @staticmethod
    def _with_last(piece: str) -> str:
        return piece[:-1] + chr(ord(piece[-1]) + LAST)

    def _may_follow(self, left: int, right: int, below: float = float("inf")) -> bool:
        """Whether merging leaves the border between two adjacent tokens open.

        ``below`` is the time up to which merges across the border count.
        """
        rank, parts, joins = self._rank, self._parts, self._rank_of_pair
        while True:
            if joins.get((left, right), below) < below:
                return False
            left_time, right_time = rank.get(left, -1), rank.get(right, -1)
            if left_time < 0 and right_time < 0:
                return True
            # Of equal merges the left one comes first: the border pair precedes the right.
            if left_time > right_time:
                below, left = left_time, parts[left][1]
            else:
                below, right = right_time + 0.5, parts[right][0]

    def _stands_alone(self, token: int) -> bool:
        """Whether the token's own characters encode to just this token."""
        while token in self._parts:
            left, right = self._parts[token]
            if not self._may_follow(left, right, self._rank[token]):
                return False
            if right in self._parts and not self._stands_alone(right):
                return False
            token = left
        return True

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of one word of byte symbols, by the last token of each of its prefixes."""
        word = self._with_last(piece)
        last: list[tuple[int, int] | None] = [None] * len(word)
        for end, (length, token) in self._tokens.iter(word):
            if last[end] is None:
                start = end - length
                if start < 0 or last[start] and self._borders[last[start][1], token]:
                    last[end] = (length, token)
        ids, end = [], len(word) - 1
        while end >= 0:
            length, token = last[end]
            ids.append(token)
            end -= length
        return tuple(reversed(ids))

    def _split_word(self, word: str) -> list[str]:
        """Normalised pieces of a word, written in byte symbols."""
        if self._plain and PLAIN_WORD.fullmatch(word):
            pieces = PLAIN_PIECES.findall(word.lower())
            if word.isascii():
                return pieces
            return ["".join([self._byte_symbols.get(c, c) for c in piece]) for piece in pieces]
        return [piece for piece, _ in self._split(self._normalize(word))]

    def _encode_word(self, word: str) -> tuple[bytes, str]:
        """Packed ids and joined token names of a run of text without white space."""
        ids: list[int] = []
        for part in self._special_pattern.split(word) if self._special_pattern else [word]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                pieces = self._split_word(part)
                if len(pieces) == 1:  # remembered with its word
                    ids.extend(self._pieces.get(pieces[0]) or self.encode_piece(pieces[0]))
                else:
                    for piece in pieces:
                        ids.extend(self._pieces[piece])
        return struct.pack(f"<{len(ids)}I", *ids), " ".join(map(self.names.__getitem__, ids))

    def encode_and_decode(self, text: str) -> tuple[bytes, str]:
        """A text's ids as little-endian unsigned 32-bit integers, and their decoded text."""
        words = text.split(" ") if SEPARATORS.search(text) else text.split()
        found = [self._words[word] for word in words]
        return b"".join([ids for ids, _ in found]), " ".join([names for _, names in found if names])


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_definition(path: str | None) -> str:
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return file.read()


def encode_documents(
    documents: DataFrame, tokenizer_path: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, its token ``ids`` in order and the text ``decoded`` from them.

    Missing and empty texts have no ids and decode to an empty text; repeated rows and
    missing ids stay.  Other columns are ignored.
    """
    definition = read_definition(tokenizer_path)

    def measure(text: str) -> tuple[np.ndarray, str]:
        ids, decoded = _codec(definition).encode_and_decode(text)
        return np.frombuffer(ids, dtype="<i4"), decoded

    return map_texts(documents, {"doc_id": id_column}, text_column,
                     "ids array<int>, decoded string", measure)


def encoding_digests(
    documents: DataFrame, tokenizer_path: str | None = None,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The digests are those of the ids as little-endian unsigned 32-bit integers and of the
    decoded text in UTF-8; they are taken where the text is encoded, so ids need not travel.
    """
    definition = read_definition(tokenizer_path)

    def measure(text: str) -> tuple[int, str, str]:
        ids, decoded = _codec(definition).encode_and_decode(text)
        return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(decoded.encode()).hexdigest())

    return map_texts(documents, {"doc_id": id_column}, text_column,
                     "n_tokens long, ids_sha256 string, decoded_sha256 string", measure)
