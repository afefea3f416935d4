"""Token counts under a byte-pair-encoding SentencePiece model, without making ids.

A text's symbols form a linked list.  A heap holds every adjacent pair that is a piece of
the vocabulary; the best pair (highest score, then leftmost) is merged until none is left.
Each merge removes one symbol, so the count is the number of initial symbols less the
number of merges.  A symbol outside the vocabulary counts as its UTF-8 bytes.

Pieces never hold a word mark after another character, so no merge crosses the start of a
word: words are counted on their own, and each worker remembers the words it has counted.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame

from clicktrail.llm.rows import Remembered, map_texts

WORD_MARK = "▁"
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class PieceCounter:
    """Counts the tokens of texts under one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as schema

        proto = schema.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != schema.TrainerSpec.BPE:
            raise ValueError("the model is not a byte-pair encoding")
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("only models that fall back to bytes are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only models that keep the text as it is are supported")
        if {p.type for p in proto.pieces} - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("user-defined and unused pieces are not supported")
        self._cost = {p.piece: -p.score for p in proto.pieces if p.type == NORMAL}
        if any(WORD_MARK in piece.lstrip(WORD_MARK) for piece in self._cost):
            raise ValueError("pieces that span words are not supported")
        self._prefix = WORD_MARK if rules.add_dummy_prefix else ""
        # Line breaks and tabs that are in no piece never merge and end a word as well.
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in self._cost))
        self._words = re.compile(
            f"[{alone}]|{WORD_MARK}*[^{WORD_MARK}{alone}]+|{WORD_MARK}+" if alone
            else f"{WORD_MARK}*[^{WORD_MARK}]+|{WORD_MARK}+"
        )
        self._counts = Remembered(self.count_word)

    def count(self, text: str) -> int:
        """Tokens of a whole text; an empty text has none."""
        if not text:
            return 0
        marked = self._prefix + text.replace(" ", WORD_MARK)
        return sum(map(self._counts.__getitem__, self._words.findall(marked)))

    def count_word(self, word: str) -> int:
        """Initial symbols less merges of one marked word."""
        cost = self._cost
        symbols: list[str | None] = list(word)
        end = len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = [
            (cost[pair], i, pair)
            for i in range(end - 1)
            if (pair := word[i:i + 2]) in cost
        ]
        heapify(pairs)
        count = sum(1 if c in cost else len(c.encode()) for c in word)
        while pairs:
            _, left, merged = heappop(pairs)
            right = after[left]
            if symbols[left] is None or right == end or symbols[left] + symbols[right] != merged:
                continue  # one of the two symbols has since merged with another
            count -= 1
            symbols[left], symbols[right] = merged, None
            follower = after[left] = after[right]
            if follower < end:
                before[follower] = left
                pair = merged + symbols[follower]
                if pair in cost:
                    heappush(pairs, (cost[pair], left, pair))
            if (leader := before[left]) >= 0:
                pair = symbols[leader] + merged
                if pair in cost:
                    heappush(pairs, (cost[pair], leader, pair))
        return count


@lru_cache(maxsize=2)
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(
    documents: DataFrame, model_path: str | None = None, limit: int = 4096,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document: ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).

    The model file is read once where the job starts and travels with the tasks.  Missing
    and empty texts have no bytes and no tokens; repeated rows and missing ids stay, each
    counted by itself.  Other columns are ignored.
    """
    with open(model_path or default_model(), "rb") as file:
        model = file.read()

    def measure(text: str) -> tuple[int, int, bool]:
        tokens = _counter(model).count(text)
        return len(text.encode()), tokens, tokens > limit

    return map_texts(documents, {"doc_id": id_column}, text_column,
                     "n_bytes long, n_tokens long, over_limit boolean", measure)
