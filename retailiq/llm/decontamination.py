"""Find documents that hold benchmark questions, also with other numbers, units or names.

Both sides are turned into templates: words in lower case, with numbers, the units
after them and capitalised words inside a sentence replaced by typed
placeholders. Windows of the benchmark's templates are hash-joined with those of
the documents, and so are windows of the words themselves, so an exact copy is
found whatever counts as a name there. Where only a template matches, the names
are compared: along one alignment of a document with an item, each of the item's
names must stand for one name of the document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailiq.llm.storage import Workspace

WINDOW = 8
LEAST_WINDOW = 5
LEAST_EXACT = 3  # words of an item that is only found word for word
LEAST_WORDS = 13
BLOCK_WINDOWS = 1_000_000  # benchmark windows that are broadcast at once, 50 MB or less

PLACEHOLDERS = ("_", "#", "%")  # a name, a number, its unit

#: Words that count as a unit when they follow a number.
UNITS = (
    "mm cm m km inch inches feet ft yards miles mg g kg grams kilograms tons pounds lb ounces ml l liters litres gallons "
    "seconds second minutes minute hours hour days day weeks week months month years year percent degrees dollars euros cents "
    "kmh mph watts volts meters metres"
).split()


def _words(text: Column) -> Column:
    """The text's words; a name as _ and itself, a number as # and its digits, the unit after it as % and itself."""
    text = F.regexp_replace(F.translate(text, "_#", "  "), r"(\d)[.,:/](?=\d)", "$1_")
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},;] \p{Lu})\p{Ll}+", "_$0")
    text = F.regexp_replace(text, r"\d(?<!\w\d)[\d_]*", " #$0 ")
    text = F.regexp_replace(F.lower(text), rf"(#[\d_]* ) ?({'|'.join(UNITS)})\b", "$1%$2")
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}_#%]+"), "")


def _is_placeholder(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(*PLACEHOLDERS)


def _templates(texts: DataFrame) -> DataFrame:
    """(id, words, template, plain) for each text: hashes of the words with bare placeholders, and of the words themselves."""
    words = texts.select("id", _words(F.col("text")).alias("words"))
    template = F.transform("words", lambda w: F.xxhash64(F.when(_is_placeholder(w), F.substring(w, 1, 1)).otherwise(w)))
    plain = F.transform("words", lambda w: F.xxhash64(F.when(_is_placeholder(w), w.substr(F.lit(2), F.length(w))).otherwise(w)))
    return words.select("id", "words", template.alias("template"), plain.alias("plain"))


def _windows(texts: DataFrame, width: int) -> DataFrame:
    """(id, at, window, exact, words) for each window of `width` words: the hash of its plain words (exact), that of its template if it has placeholders, and the whole text's words."""
    last = F.size("words") - width
    texts = texts.withColumn("at", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
    plain, template = (F.xxhash64(*(F.get(kind, F.col("at") + k) for k in range(width))).alias(kind) for kind in ("plain", "template"))
    texts = texts.select("id", "at", "words", plain, template)
    both = F.when(F.col("plain") == F.col("template"), F.array("plain")).otherwise(F.array("plain", "template"))
    return texts.withColumn("window", F.explode(both)).select("id", "at", "window", (F.col("window") == F.col("plain")).alias("exact"), "words")


def _changed_windows(hits: DataFrame, items: DataFrame, work: Workspace) -> DataFrame:
    """The hits whose values differ from the item's, without alignments where one of its names becomes several.

    Equal numbers and units may play different roles in an item, so each may change by itself.
    """
    theirs = F.slice("words", F.col("item_at") + 1, F.col("width"))
    hits = hits.join(items.select(F.col("id").alias("item"), "words"), "item").withColumn("theirs", theirs).drop("words")
    hits = work.save(hits.where("own <> theirs"), "changed")
    alignment = ["id", "item", "shift"]
    names = hits.select(*alignment, F.explode(F.arrays_zip("theirs", "own")).alias("v")).select(*alignment, "v.*").where(F.col("theirs").startswith("_"))
    mixed = names.groupBy(*alignment, "theirs").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low <> high")
    return hits.join(mixed.select(*alignment).distinct(), alignment, "left_anti")


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """One row (id, item, words, changed) per document and benchmark item that it holds.

    A document holds an item if exact or consistently changed windows cover at
    least LEAST_WORDS of its words, or all words of a shorter item; `words` is
    that number, and `changed` says whether a value behind a placeholder differs.
    Items of fewer than LEAST_WINDOW words are found only word for word; those of
    fewer than LEAST_EXACT are too short to tell and match nothing, as do null and
    empty texts. Windows of which most words are
    placeholders count only where the document has the very same words.
    Rows without an id aren't reported. Repeated rows count once. Other columns
    are ignored.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item_column).alias("id"), F.col(item_text_column).alias("text")).where("id is not null and text is not null").distinct()
    templates = work.save(_templates(items), "templates").withColumn("n", F.size("words"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    doc_words = _templates(texts)
    width_of = F.least("n", F.lit(WINDOW))
    found = []
    for width in sorted(r["w"] for r in templates.where(F.col("n") >= LEAST_EXACT).select(width_of.alias("w")).distinct().collect()):
        slots = F.size(F.filter(F.slice("words", F.col("at") + 1, width), _is_placeholder))
        own = _windows(templates.where(width_of == width), width).select(F.col("id").alias("item"), F.col("at").alias("item_at"), "window", "exact", slots.alias("slots"))
        own = own.where(F.col("exact") | (F.col("slots") <= width // 2 if width >= LEAST_WINDOW else F.lit(False)))
        own = work.save(own, f"windows-{width}")
        blocks = -(-own.count() // BLOCK_WINDOWS)
        for block in range(blocks):
            part = own.where(F.pmod("window", F.lit(blocks)) == block)
            values = F.when(~F.col("exact"), F.slice("words", F.col("at") + 1, width))
            hits = _windows(doc_words, width).drop("exact").join(F.broadcast(part), "window")
            found.append(hits.select("id", "item", (F.col("at") - F.col("item_at")).alias("shift"), "item_at", F.lit(width).alias("width"), values.alias("own")))
    if not found:
        nothing = texts.join(items.select(F.col("id").alias("item")), F.lit(False))
        return nothing.select(F.col("id").alias(id_column), F.col("item").alias(item_column), F.lit(0).alias("words"), F.lit(False).alias("changed"))
    hits = work.save(reduce(DataFrame.union, found), "hits")
    columns = ["id", "item", "item_at", "width"]
    exact = hits.where("own is null").select(*columns, F.lit(False).alias("changed"))
    hits = exact.union(_changed_windows(hits.where("own is not null"), templates, work).select(*columns, F.lit(True)))
    covered = hits.select("id", "item", F.explode(F.sequence(F.col("item_at"), F.col("item_at") + F.col("width") - 1)).alias("word"), "changed")
    covered = covered.groupBy("id", "item", "word").agg(F.bool_or("changed").alias("changed"))
    covered = covered.groupBy("id", "item").agg(F.count("*").cast("int").alias("words"), F.bool_or("changed").alias("changed"))
    lengths = templates.groupBy(F.col("id").alias("item")).agg(F.min("n").alias("n"))
    covered = covered.join(lengths, "item").where(F.col("words") >= F.least("n", F.lit(LEAST_WORDS)))
    return work.finish(covered.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "words", "changed"))
