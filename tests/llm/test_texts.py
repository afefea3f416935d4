"""Operators on single texts, against libraries, brute force and small pages."""

from __future__ import annotations

import random
import struct
import time
from collections import Counter
from itertools import product

import pytest

from clicktrail.llm import chat_repair, language_divergence, main_text
from clicktrail.llm.benchmark_overlap import benchmark_leaks
from clicktrail.llm.bpe_codec import BytePairCodec, default_tokenizer, encode_documents
from clicktrail.llm.token_counts import PieceCounter, count_tokens, default_model

# Made-up texts: ordinary, empty, broken and many-script ones.
TEXTS = [
    "", " ", "The cat sat.\n\nOn the mat,  twice!", "a" * 3000, "漢字かな交じり 😀 é é", "Σίσυφος ΣΑΣ İ ß",
    "<s> </s> <|startoftext|>hi<|endoftext|>", "don't WE'LL 'S 123", "\x1c a\x1fb\x85c\xa0d", "=== .... !!!",
]


def made_up_texts(count: int) -> list[str]:
    chance = random.Random(4)
    return ["".join(chance.choices("abcdeinrstth .,'!018éßñ\n", k=chance.randint(1, 150))) for _ in range(count)]


def test_token_counts_equal_the_library():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    with open(default_model(), "rb") as file:
        counter = PieceCounter(file.read())
    for text in TEXTS + made_up_texts(500):
        assert counter.count(text) == len(library.encode(text)), text


def test_encoding_equals_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    with open(default_tokenizer(), encoding="utf-8") as file:
        codec = BytePairCodec(file.read())
    for text in TEXTS + made_up_texts(500):
        ids = library.encode(text, add_special_tokens=False).ids
        packed, decoded = codec.encode_and_decode(text)
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == ids, text
        assert decoded == library.decode(ids, skip_special_tokens=False)


def test_token_jobs_keep_missing_texts_and_ids(spark):
    rows = spark.createDataFrame(
        [(2**60 + 1, None, "x"), (None, "two words", "y"), (2**60 + 1, None, "x")],
        "doc_id long, text string, n_tokens string")
    counts = {(r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(rows).collect()}
    assert counts == {(2**60 + 1, 0, 0), (None, 9, 2)}
    assert encode_documents(rows).count() == 3
    assert count_tokens(rows.limit(0)).count() == 0


def least_cost(roles: tuple) -> int:
    """Cheapest repair by trying every choice."""
    best = {"": 0}
    for role in roles:
        reached: dict[str, int] = {}
        for before, cost in best.items():
            options = [(before, chat_repair.MERGE)] if before and before == role else []
            for after in chat_repair.NEXT[before]:
                label = chat_repair.RELABEL if role else chat_repair.LABEL
                options.append((after, 0 if after == role else label))
                if role in chat_repair.NEXT[after]:
                    options.append((role, chat_repair.INSERT))
            for after, more in options:
                reached[after] = min(reached.get(after, 10**9), cost + more)
        best = reached
    return min(best.values())


def test_chat_repair_is_legal_and_cheapest():
    costs = {"keep": 0, "merge": chat_repair.MERGE, "insert": chat_repair.INSERT}
    for size in range(1, 5):
        for roles in product((*chat_repair.ROLES, None), repeat=size):
            path = chat_repair.repair(list(roles))
            state = ""
            for action, role, inserted in path:
                for written in ([inserted] if inserted else []) + [role] * (action != "merge"):
                    assert written in chat_repair.NEXT[state]
                    state = written
            total = sum(costs.get(action, chat_repair.RELABEL if role else chat_repair.LABEL)
                        for (action, _, _), role in zip(path, roles, strict=True))
            assert total == least_cost(roles)


def test_a_chat_over_many_partitions_reads_like_one(spark):
    chance = random.Random(2)
    # Made-up turns of one long conversation with roles at random.
    turns = [(1, i, chance.choice(chat_repair.ROLES), f"t{i}") for i in range(600)]
    parts = chat_repair.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    rendered = "".join(r.rendered for r in parts.orderBy("place").collect())
    assert rendered.startswith("<|im_start|>") and rendered.endswith("<|im_end|>\n")
    assert rendered.count("<|im_start|>") == rendered.count("<|im_end|>")
    assert all(rendered.count(text) >= 1 for _, _, _, text in turns)


@pytest.mark.parametrize("page, text", [
    ("", ""), ("<", ""),
    ('<nav><a href="/">Home</a></nav><article><h1>A &lt; B</h1><p>One<br>two  three.<p>End.</article>'
     "<footer>&copy; us</footer>", "A < B\n\nOne two three.\n\nEnd."),
    ('<article><p>Some text, long enough.</p><script>var t="</p>"</script></article>'
     '<div class="comments"><p>I like this.</p></div>', "Some text, long enough."),
])
def test_main_text_of_small_pages(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<article><p>{0}</p><p class='advert'>Buy our new phone today.</p><p>{0}</p></article>", "{0}\n\n{0}"),
    ("<article><p class=related>More of this</p><p>{0}</p><p>{0}</p></article>", "{0}\n\n{0}"),
    ("<p>No.</p>", "No."),
    ("<article><p>{0}</p><p class='share-of-market'>Their share grew to a third.</p></article>",
     "{0}\n\nTheir share grew to a third."),
    ("<div class='site-footer'>{0}</div>", ""),
])
def test_each_block_is_judged_by_its_own_evidence(page, text):
    long = "The old bridge was closed for repairs after the flood, and people took the ferry instead. " * 2
    assert main_text.main_text(page.format(long.strip())) == text.format(long.strip())


@pytest.mark.parametrize("broken", ["<a ", "<div>word ", '<a ="', "<div></p>", "<a href='"])
def test_long_broken_pages_take_seconds(broken):
    start = time.process_time()
    main_text.main_text("<p>begin</p>" + broken * (1_000_000 // len(broken)) + '"')
    assert time.process_time() - start < 20


def test_pages_without_text_and_empty_tables(spark):
    schema = "page_id long, url string, html string, text string"
    rows = [(1, "u", None, "other"), (None, None, "", None), (2, "v", "<p>No.</p>", "x"), (2, "v", "<p>No.</p>", "x")]
    table = spark.createDataFrame(rows, schema)
    found = sorted(map(tuple, main_text.extract_main_text(table).collect()), key=str)
    assert found == [(1, "u", "", 0), (2, "v", "No.", 3), (2, "v", "No.", 3), (None, None, "", 0)]
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_quality_counts_equal_brute_force(spark):
    texts = [None, *TEXTS, *made_up_texts(60), "one two three " * 40, "a b c\na b c\n\n \nx"]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in language_divergence.quality_verdicts(rows).collect():
        text = texts[row.doc_id] or ""
        for mark in "\t\n\x0b\x0c\r":
            lines, text = (text.split("\n") if mark == "\t" else lines), text.replace(mark, " ")
        words = [word for word in text.split(" ") if word]
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        inside = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        full = [line for line in lines if line.strip(" \t\x0b\x0c\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(inside), len(full) - len(set(full)))


def test_reordered_benchmark_passages_are_found(spark):
    item = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j10"
    # Made-up documents: whole, in another order, a part only, and unrelated.
    texts = [f"x {item} y", "f6 g7 h8 i9 j10 and a1 b2 c3 d4 e5", "a1 b2 c3 d4", None, "nothing here at all now"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.covered_words) for r in benchmark_leaks(rows, items).collect()}
    assert found == {(0, 7, 10), (1, 7, 10)}
