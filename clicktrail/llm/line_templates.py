"""Line deduplication by templates: lines that recur across documents with changing fields.

Lines are parsed by a tree of fixed depth: first by their number of words, then by their
leading words.  Words with digits are variable fields from the start.  Within a leaf of the
tree, a later word stays part of the template if enough documents have it at that place; any
other word is a variable field too.  The lines of a leaf that then read alike share a template, and
a template found in many documents is boilerplate: every document but the first loses it.
Equal long lines are copied passages and go from the second document on.

Lines are counted by fingerprints.  The wording of a line in a busy leaf is read again from the
first document that has it, so a line that a third of all documents have is read once.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktrail.llm.rows import map_columns, whole_text, with_types_of
from clicktrail.session import fresh_folder

FIELD = "<*>"
#: Leading words that choose a leaf, after the number of words.
DEPTH = 3
#: Documents that must share a template before it counts as boilerplate.
LEAST_DOCUMENTS = 10
#: A line of more words is a passage, dropped wherever an earlier document has it too.
PASSAGE_WORDS = 50
#: Share of the words after the leading ones that may be variable fields.
MOST_FIELDS = 0.5
DIGIT = re.compile(r"\d")


def mask(line: str) -> list[str]:
    """The words of a line, with a field for each word that has a digit."""
    words = line.split()
    if DIGIT.search(line):
        return [FIELD if DIGIT.search(word) else word for word in words]
    return words


def number_of(text: str) -> int:
    """A signed 64-bit fingerprint."""
    return xxhash.xxh3_64_intdigest(text) - 2**63


def _parse(ids: list, copies: list[int], texts: list[str]) -> list[list]:
    rows = []
    for doc_id, copy, text in zip(ids, copies, texts, strict=True):
        for place, line in enumerate(text.split("\n")):
            if words := mask(line):
                leaf = f"{len(words)} {' '.join(words[:DEPTH])}"
                passage = number_of(line) if len(words) > PASSAGE_WORDS else None
                rows.append((doc_id, copy, place, number_of(leaf), number_of(" ".join(words)), passage))
    return [[row[i] for row in rows] for i in range(6)]


#: What tells documents apart, as those of different texts may share an id.
DOCUMENT = ["doc_id", "copy"]


def copied_passages(lines: DataFrame) -> DataFrame:
    """``doc_id, copy, place`` of passages that an earlier document has too; ``lines`` has
    these columns and ``passage``."""
    document = F.struct(*DOCUMENT)
    passages = lines.where(F.col("passage").isNotNull()).select(*DOCUMENT, "place", "passage")
    copied = passages.groupBy("passage").agg(F.min(document).alias("first"), F.max(document).alias("last"))
    copied = copied.where(F.col("first") != F.col("last")).select("passage", "first")
    return passages.join(copied, "passage").where(document != F.col("first")).select(*DOCUMENT, "place")


def later_words(texts: DataFrame, forms: DataFrame) -> DataFrame:
    """``leaf, form, documents, later`` and ``words``: fingerprints of the later words of each
    line form, missing for fields, and their number.  ``forms`` names a ``line`` that has the form."""
    line = F.struct("line.place", "leaf", "form", "documents")
    wanted = forms.groupBy("line.doc_id", "line.copy").agg(F.collect_list(line).alias("wanted"))

    def read(texts: list[str], wanted: list[list[dict]]) -> list[list]:
        rows = []
        for text, places in zip(texts, wanted, strict=True):
            lines = text.split("\n")
            for line in places:
                words = mask(lines[line["place"]])[DEPTH:]
                rows.append((line["leaf"], line["form"], line["documents"], len(words),
                             [None if word == FIELD else number_of(word) for word in words]))
        return [[row[i] for row in rows] for i in range(5)]

    schema = StructType.fromDDL("leaf long, form long, documents long, later int, words array<long>")
    # Repeated rows of a document would count its lines again.
    return map_columns(texts.join(wanted, DOCUMENT).select("text", "wanted"), schema, read).dropDuplicates(
        ["leaf", "form"])


def recurring_forms(lines: DataFrame, texts: DataFrame, least_documents: int) -> DataFrame:
    """Line forms of recurring templates, as ``form`` and ``first``, the first document with the
    template.  ``lines`` has ``doc_id, copy, place, leaf, form``, ``texts`` has ``doc_id, copy, text``."""
    document = F.struct(*DOCUMENT)
    in_documents = lines.groupBy("leaf", "form", *DOCUMENT).agg(F.min("place").alias("place"))
    forms = in_documents.groupBy("leaf", "form").agg(
        F.count(F.lit(1)).alias("documents"), F.min(F.struct(*DOCUMENT, "place")).alias("line"))
    # No template of another leaf can be in enough documents.
    busy = forms.groupBy("leaf").agg(F.sum("documents").alias("most")).where(
        F.col("most") >= least_documents).select("leaf")
    folder = fresh_folder(lines.sparkSession, "line-forms")
    later_words(texts, forms.join(busy, "leaf")).write.parquet(folder)
    forms = lines.sparkSession.read.parquet(folder)

    words = forms.select("leaf", "form", "documents", F.posexplode("words").alias("place", "word")).where(
        F.col("word").isNotNull())
    steady = words.groupBy("leaf", "place", "word").agg(F.sum("documents").alias("most")).where(
        F.col("most") >= least_documents).select("leaf", "place", "word")
    kept = words.select("leaf", "form", "place", "word").join(steady, ["leaf", "place", "word"]).groupBy(
        "leaf", "form").agg(
        F.sum(F.xxhash64("place", "word").cast("decimal(38,0)")).alias("template"), F.count(F.lit(1)).alias("steady"))
    # Lines without later words are told apart by their leaf alone.
    templates = forms.select("leaf", "form", "later").join(kept, ["leaf", "form"], "left").where(
        F.col("later") - F.coalesce("steady", F.lit(0)) <= MOST_FIELDS * F.col("later")
    ).select("leaf", "form", F.coalesce("template", F.lit(0).cast("decimal(38,0)")).alias("template"))
    # A document may have several forms of one template and counts once.
    recurring = (
        in_documents.join(templates, ["leaf", "form"]).select("leaf", "template", *DOCUMENT).distinct()
        .groupBy("leaf", "template").agg(F.count(F.lit(1)).alias("documents"), F.min(document).alias("first"))
        .where(F.col("documents") >= least_documents)
    )
    return templates.join(recurring, ["leaf", "template"]).select("form", "first")


def boilerplate_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """``doc_id, copy`` (a hash of the text) and ``dropped``, the places of its lines that
    boilerplate templates cover or that are passages of an earlier document.

    Documents without such lines are left out.  The first document of a template or passage,
    by id, keeps its lines, so no wording disappears from the corpus.  Repeated rows count as one
    document; different texts that share an id are documents of their own.  Documents without an
    id keep every line and count for no template.
    """
    text = whole_text(text_column)
    texts = documents.select(F.col(id_column).alias("doc_id"), F.xxhash64(text).alias("copy"), text.alias("text"))
    schema = with_types_of(texts, DOCUMENT, "place int, leaf long, form long, passage long")
    folder = fresh_folder(documents.sparkSession, "lines")
    # Several steps read the parsed lines, so they are stored once.
    map_columns(texts.where(F.col("doc_id").isNotNull()), schema, _parse).write.parquet(folder)
    lines = documents.sparkSession.read.schema(schema).parquet(folder)
    covered = lines.select(*DOCUMENT, "place", "form").join(recurring_forms(lines, texts, least_documents), "form").where(
        F.struct(*DOCUMENT) != F.col("first")).select(*DOCUMENT, "place")
    return covered.unionByName(copied_passages(lines)).groupBy(*DOCUMENT).agg(
        F.collect_set("place").alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """A text without the lines at some places."""
    lines = F.filter(F.split(text, "\n"), lambda line, place: ~F.array_contains(dropped, place))
    return F.when(dropped.isNull(), text).otherwise(F.array_join(lines, "\n"))


def drop_boilerplate_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """Every row as the struct ``row`` with its shortened ``text`` and ``n_dropped`` lines.

    Nesting the row keeps its columns apart from the new ones.  A missing text stays missing.
    """
    dropped = boilerplate_lines(documents, id_column, text_column, least_documents)
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("doc_id"),
                            F.xxhash64(whole_text(text_column)).alias("copy"))
    text = F.col(f"row.{text_column}").cast("string")
    return rows.join(dropped, DOCUMENT, "left").select(
        "row", without_lines(text, F.col("dropped")).alias("text"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
    )


def line_report(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id, n_lines, n_dropped`` and the ``text`` that is left."""
    kept = drop_boilerplate_lines(documents, id_column, text_column)
    lines = F.size(F.split(F.coalesce(F.col(f"row.{text_column}"), F.lit("")), "\n"))
    return kept.select(F.col(f"row.{id_column}").alias("doc_id"), lines.alias("n_lines"), "n_dropped", "text")
