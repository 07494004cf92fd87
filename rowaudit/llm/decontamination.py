"""Benchmark questions that leaked into a corpus, also with other numbers or names.

Texts become templates: numbers, units after them, and names inside a sentence
are replaced by typed placeholders. A capitalised word that starts a sentence may
be a name or not, so its windows are looked up both ways. Windows of template words
are looked up among the benchmark's, and a leak needs enough windows in the same
order, with every benchmark value standing for one value throughout. Items that
are too short for this, or hold little but values, are looked up word for word.
Everything is expressed with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowaudit.llm.storage import narrowed, saved

#: Words of a window.
WINDOW = 8
#: Words of a window that are no placeholders, at least. Lists of other numbers would match without them.
LITERAL_WORDS = 2
#: Words of an item that is looked up word for word, at least; fewer stand in many texts by chance.
LEAST_WORDS = 4
#: Windows that must match in the same order: 13 words in a row, or the whole of a shorter item.
MIN_WINDOWS = 6

#: Each placeholder is a control character, so no text holds one by itself.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
#: Marks a capitalised word that may be a name.
MAYBE_NAME = "\x04"
_MEASURES = (
    "mm|cm|m|km|mi|miles?|feet|ft|inch(?:es)?|yards?|g|kg|mg|lbs?|pounds?|ounces?|oz|tons?|l|ml|liters?|litres?|gallons?"
    "|s|ms|sec(?:onds?)?|min(?:utes?)?|h|hours?|days?|weeks?|months?|years?|dollars?|euros?|cents?|percent|mph|kmh|degrees?"
)


def _marked(text: Column) -> Column:
    """The text with a placeholder or mark before each number, unit, name and possible name."""
    # The capital letter is looked for first, as it is rarer than what may stand before it.
    text = F.regexp_replace(text, "[\\x01-\\x04]", " ")
    text = F.regexp_replace(text, r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;] )", NAME)
    text = F.regexp_replace(text, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{M}}\p{{N}}{NAME}])", MAYBE_NAME)
    text = F.regexp_replace(text, r"\p{N}+(?:[.,]\p{N}+)*+", f" {NUMBER}$0 ")
    return F.regexp_replace(text, rf"(?i)\p{{N}} {{1,3}}(?={NUMBER}?(?:{_MEASURES})\b)", f"$0{UNIT}")


def _words(text: Column) -> Column:
    """Lower-case words, each behind its placeholder if it has one; decimal marks stay inside numbers."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}\x01-\x04.,]+|[.,](?!\p{N})|(?<!\p{N})[.,]"), lambda word: word != "")


def template(text: Column) -> Column:
    """Words of the template: placeholders stand alone, and possible names keep their mark."""
    return _words(F.regexp_replace(_marked(text), r"([\x01-\x03])[\p{L}\p{N}.,]*[\p{L}\p{N}]", "$1"))


def _once(value: Column) -> Column:
    """``value``, computed once for each row. Spark would repeat a plain expression in every filter on its result."""
    return F.explode(F.array(value))


def _windows(texts: DataFrame, words: str) -> DataFrame:
    """A row for each window: the position of its first word, and its hash with possible names as words and as names."""
    plain = F.transform(words, lambda word: F.xxhash64(F.ltrim(word, F.lit(MAYBE_NAME))))
    named = F.transform(words, lambda word: F.xxhash64(F.when(word.startswith(MAYBE_NAME), NAME).otherwise(word)))
    hashed = texts.withColumns({"plain": plain, "named": named})
    # Spark compiles the hashing of a window in a row of its own, but not that inside an array.
    placed = hashed.select("*", F.posexplode(words).alias("place", "first")).where(F.col("place") <= F.size(words) - WINDOW)

    def window(way: str) -> Column:
        return F.xxhash64(*(F.get(way, F.col("place") + shift) for shift in range(WINDOW))).alias(f"as_{way}")

    return placed.select(*texts.columns, "place", window("plain"), window("named"))


def _text_windows(texts: DataFrame) -> DataFrame:
    """``id`` of each text with its windows."""
    return _windows(texts.select("id", _once(template(F.col("text"))).alias("words")), "words").drop("words")


def _each_way(windows: DataFrame) -> DataFrame:
    """``windows`` with one hash in each row, ``window``."""
    ways = F.array_distinct(F.array("as_plain", "as_named"))
    return windows.withColumn("window", F.explode(ways)).drop("as_plain", "as_named")


def _exact_words(text: Column) -> Column:
    """Hashes of the text's words as they stand."""
    return F.transform(_words(F.regexp_replace(text, "[\\x01-\\x04]", " ")), lambda word: F.xxhash64(word))


def _exact_leaks(texts: DataFrame, items: DataFrame) -> DataFrame:
    """``id``, ``item`` and number of windows where all words of an item stand in a text, one after the other."""
    items = items.select("item", F.hash("text").alias("version"), _exact_words(F.col("text")).alias("words")).where(F.size("words") >= LEAST_WORDS)
    widths = [row[0] for row in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()]  # a few at most
    if not widths:
        return items.select(F.lit(None).alias("id"), "item", F.lit(0).cast("long").alias("windows")).limit(0)

    def windows(rows: DataFrame, widths: Column) -> DataFrame:
        def starting(place: Column) -> Column:
            fitting = F.filter(widths, lambda width: place + width - 1 <= F.size("words"))
            return F.transform(fitting, lambda width: F.xxhash64(width, F.slice("words", place, width)))

        places = F.transform(F.sequence(F.lit(1), F.size("words")), starting)
        found = rows.where(F.size("words") > 0).select("*", F.posexplode(places).alias("place", "windows"))
        return found.withColumn("window", F.explode("windows")).drop("words", "windows")

    known = windows(items, F.array(F.least(F.size("words"), F.lit(WINDOW)))).withColumnRenamed("place", "item_place")
    known = saved(known, "exact-windows")
    sizes = known.groupBy("item", "version").agg(F.count("*").alias("needed"))
    met = windows(texts.select("id", _once(_exact_words(F.col("text"))).alias("words")), F.array(*map(F.lit, widths))).join(known, "window")
    whole = met.groupBy("id", "item", "version", (F.col("place") - F.col("item_place")).alias("shift")).agg(F.count("*").alias("windows"))
    return whole.join(sizes, ["item", "version"]).where("windows = needed").select("id", "item", "windows")


def leaks(
    documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """``id`` and ``item`` of each document that holds a benchmark item, with the ``windows`` matched.

    Null and empty texts hold nothing and leak nothing, and items of fewer than
    ``LEAST_WORDS`` words are not looked for. Repeated items are reported each. Spark
    sends the benchmark's windows to the documents while they are small, and joins by
    window when they are not.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")).where("item is not null and text is not null").distinct()
    items = saved(items.withColumn("words", template(F.col("text"))), "benchmark-items")
    literal = F.filter(F.slice("words", F.col("place") + 1, WINDOW), lambda word: ~word.isin(NUMBER, UNIT, NAME))
    known = _windows(items.withColumn("version", F.hash("text")), "words").where(F.size(literal) >= LITERAL_WORDS)
    known = saved(_each_way(known).select("item", "version", F.col("place").alias("item_place"), "window"), "benchmark-windows")
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))

    found = _text_windows(texts)
    hashes = known.select("window").distinct()
    for way in ("plain", "named"):
        found = found.join(hashes.select(F.col("window").alias(f"as_{way}"), F.lit(True).alias(way)), f"as_{way}", "left")
    found = _each_way(found.where("plain or named").drop("plain", "named"))
    matched = found.join(known, "window").groupBy("id", "item", "version", (F.col("place") - F.col("item_place")).alias("shift"))
    matched = matched.agg(F.collect_set("item_place").alias("places")).withColumn("count", F.size("places").cast("long"))
    sizes = known.groupBy("item", "version").agg(F.least(F.countDistinct("item_place"), F.lit(MIN_WINDOWS)).alias("needed"))
    enough = saved(matched.join(sizes, ["item", "version"]).where("count >= needed"), "template-matches")
    consistent = _consistent(enough, texts, items).select("id", "item", F.col("count").alias("windows"))
    others = items.join(known.select("item", F.col("version")).distinct(), (items["item"] == known["item"]) & (F.hash(items["text"]) == known["version"]), "left_anti")
    every = consistent.unionByName(_exact_leaks(texts, others))
    return every.groupBy(F.col("id").alias(id), F.col("item").alias(item)).agg(F.max("windows").alias("windows"))


def _values(text: Column) -> Column:
    """Positions and values of a text's placeholders."""
    words = F.transform(_words(_marked(text)), lambda word, place: F.struct(place.alias("place"), F.translate(word, MAYBE_NAME, NAME).alias("word")))
    return F.filter(words, lambda slot: slot["word"].rlike("^[\\x01-\\x03]"))


def _consistent(matches: DataFrame, documents: DataFrame, items: DataFrame) -> DataFrame:
    """Matches in whose windows no benchmark value stands for two values of the document, or with enough windows word for word."""
    slots = items.select("item", F.hash("text").alias("version"), F.explode(_values(F.col("text"))).alias("slot"))
    slots = slots.select("item", "version", F.col("slot.place").alias("item_place"), F.col("slot.word").alias("item_value"))

    def holds(place: Column) -> Column:
        return F.col("item_place").between(place, place + WINDOW - 1)

    wanted = matches.join(slots, ["item", "version"]).where(F.exists("places", holds)).drop("places")
    wanted = saved(wanted.withColumn("place", F.col("item_place") + F.col("shift")), "template-slots")
    holders = narrowed(documents, wanted, "id").join(wanted.select("id").distinct(), "id", "left_semi")
    values = holders.select("id", F.explode(_values(F.col("text"))).alias("slot")).select("id", "slot.*")
    match = ["id", "item", "version", "shift"]
    changed = F.collect_set(F.when(F.col("word") != F.col("item_value"), F.col("item_place")))
    pairs = wanted.join(values, ["id", "place"]).groupBy(*match, "item_value").agg(F.min("word").alias("least"), F.max("word").alias("most"), changed.alias("changed"))
    doubts = pairs.groupBy(*match).agg(F.max(F.col("least") != F.col("most")).alias("doubtful"), F.flatten(F.collect_list("changed")).alias("changed"))
    verbatim = F.filter("places", lambda place: ~F.exists("changed", lambda slot: slot.between(place, place + WINDOW - 1)))
    doubted = matches.join(doubts.where("doubtful"), match, "left")
    return doubted.where(F.col("doubtful").isNull() | (F.size(verbatim) >= F.col("needed")))
