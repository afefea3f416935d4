"""Quality rules: does a text look like writing in a known language?

Two histograms of each text, one of character classes and one of common words, are compared
with references for its language by the Jensen-Shannon distance (0 for equal histograms, 1
for disjoint ones).  Lists, tables, shouted or symbol-ridden texts are far from every
reference.  Basic counts of repeated lines and repeated wording guard the same verdict.

Everything is a column expression: one pass over the texts, no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.rows import whole_text

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = r"\x20\x09-\x0D"
LOWER = "a-zß-öø-ÿœ"
MARKS = ".,;:!?'\"()-’“”„«»¿¡–—"

#: The most frequent words of each language, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this are at from",
    "de": "der die und in den von zu das mit sich des auf für im ist nicht dem ein eine als",
    "es": "de la que el en y los se del las un con por no su una para es al lo",
    "fr": "de la le et les des en un du que une pour est qui par dans avec sur pas au",
}
#: Share of the most frequent word; the word of rank r has this share divided by r.
FIRST_WORD_SHARE = 0.062
#: Usual shares of lower-case letters, other letters, digits, white space, punctuation, symbols.
CHARACTER_SHARES = (0.793, 0.022, 0.004, 0.161, 0.019, 0.001)

#: Farthest a text may be from its reference.
MOST_CHARACTER_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.28
#: Shorter texts give no steady histogram and are not judged by it.
LEAST_CHARACTERS = 200
LEAST_WORDS = 100


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def js_distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms given as arrays of shares."""

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    divergence = total(F.zip_with(shares, reference, lambda p, q: (term(p, q) + term(q, p)) / 2))
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice among ``words``."""
    last = F.size(words) - 3
    windows = F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )).otherwise(F.array().cast("array<bigint>"))

    def starts(windows: Column) -> Column:
        # Sorting numbers is far cheaper than sorting structs: the high bits hold part of the
        # hash, the low ones the place.  The whole hash decides; looking two places to each
        # side steps over a chance neighbour with the same part.
        place = lambda packed: packed.bitwiseAND(F.lit(2**30 - 1)).cast("int")
        ordered = F.sort_array(F.transform(
            windows, lambda h, i: F.shiftleft(h, 30).bitwiseOR(i.cast("long"))))

        def repeats(seen: Column, packed: Column, k: Column) -> Column:
            same = [
                (F.shiftright(F.get(seen, k + step), 30) == F.shiftright(packed, 30))
                & (F.get(windows, place(F.get(seen, k + step))) == F.get(windows, place(packed)))
                for step in (-2, -1, 1, 2)
            ]
            return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False)) | (
                F.coalesce(same[2], F.lit(False)) | F.coalesce(same[3], F.lit(False)))

        return bind(ordered, lambda seen: F.sort_array(F.transform(
            F.filter(seen, lambda packed, k: repeats(seen, packed, k)), place)))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda i, k: F.least(
            F.lit(3), F.coalesce(F.get(starts, k + 1) - i, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda a, b: a + b)

    # Most texts repeat no window, which a set of the windows tells without sorting them.
    return bind(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"),
    ).otherwise(bind(starts(w), covered)))


def character_shares(length: Column, spaces: Column, rest: Column) -> Column:
    """Shares of the character classes of a text of ``length``, of which ``rest`` is left
    without lower-case letters and white space."""
    others = F.char_length(rest)
    digits = others - F.char_length(without(rest, "0123456789"))
    marks = others - F.char_length(without(rest, MARKS))
    symbols = others - F.char_length(without(rest, SYMBOLS + "=+~^_@/\\{}[]`"))
    counts = F.array(length - others - spaces, others - digits - marks - symbols,
                     digits, spaces, marks, symbols)
    return F.transform(counts, lambda n: n / F.greatest(length, F.lit(1)))


def word_distance(words: Column, language: Column) -> Column:
    """Distance of the common-word histogram from the nearest reference that applies.

    A known language is compared with its own reference, an unnamed one with all of them.
    """
    lists = {code: text.split() for code, text in COMMON_WORDS.items()}
    shares = [FIRST_WORD_SHARE / rank for rank in range(1, 21)]
    reference = F.array(*map(F.lit, [*shares, 1 - sum(shares)]))
    references = F.create_map(*[
        part for code, common in lists.items()
        for part in (F.lit(code), F.array(F.array(*map(F.lit, common))))
    ])
    everything = F.array(*[F.array(*map(F.lit, common)) for common in lists.values()])
    known = sorted({form for common in lists.values() for word in common
                    for form in (word, word.capitalize(), word.upper())})
    amount = F.greatest(F.size(words), F.lit(1))
    # The common words of the text alone, each between blanks, so that counting is cheap.
    found = F.concat(F.lit(" "), F.array_join(
        F.filter(words, lambda word: word.isin(known)), "  "), F.lit(" "))
    found = F.lower(found)

    def distance(common: Column, text: Column) -> Column:
        counts = F.transform(common, lambda word: (
            F.char_length(text) - F.char_length(F.replace(text, F.concat(F.lit(" "), word, F.lit(" "))))
        ) / (F.char_length(word) + 2) / amount)
        return bind(counts, lambda c: js_distance(F.concat(c, F.array(1 - total(c))), reference))

    return bind(found, lambda text: F.array_min(F.transform(
        F.coalesce(F.element_at(references, language), everything),
        lambda common: distance(common, text),
    )))


def quality_verdicts(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Per document its counts, its distances from the language references and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words and texts of which more than half the
    words lie in repeated three-word windows.  Others are kept unless a histogram is farther
    from its reference than the limits above; texts too short for a steady histogram are not
    judged by it, nor are texts in a language without a reference.  A missing text counts as
    an empty one; a missing language is compared with every reference.
    """
    text = F.col("text")
    words = F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    language = F.lower(F.col("language"))
    judged = language.isNull() | language.isin(list(COMMON_WORDS))
    length = F.char_length(text)

    def of_words(words: Column, rest: Column, letters: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            letters.cast("long").alias("word_chars"),
            (F.char_length(rest) - F.char_length(without(rest, SYMBOLS))).cast("long").alias("n_symbols"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(judged & (length >= LEAST_CHARACTERS), js_distance(
                character_shares(length, length - letters, rest),
                F.array(*map(F.lit, CHARACTER_SHARES)),
            )).alias("character_distance"),
            F.when(judged & (F.size(words) >= LEAST_WORDS), word_distance(words, language))
            .alias("word_distance"),
        )

    rest = F.regexp_replace(text, f"[{LOWER}{WHITE_SPACE}]+", "")
    measured = (
        documents.select(
            F.col(id_column).alias("doc_id"), whole_text(text_column).alias("text"),
            F.col(language_column).cast("string").alias("language"),
        )
        .select(
            "doc_id",
            bind(words, lambda w: bind(rest, lambda r: bind(
                F.aggregate(w, F.lit(0), lambda sum, word: sum + F.char_length(word)),
                lambda letters: of_words(w, r, letters),
            ))).alias("of_words"),
            bind(lines, lambda l: F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        )
        .select("doc_id", "of_words.*", "n_dup_lines")
    )
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    far = (F.coalesce(F.col("character_distance"), F.lit(0.0)) > MOST_CHARACTER_DISTANCE) | (
        F.coalesce(F.col("word_distance"), F.lit(0.0)) > MOST_WORD_DISTANCE)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~far).alias("kept"),
        "character_distance", "word_distance",
    )
