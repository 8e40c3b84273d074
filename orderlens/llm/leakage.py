"""Benchmark questions inside training documents, also with other numbers, names or units.

Texts are reduced to templates: words in lower case, with numbers, names and units as typed
placeholders.  Windows of the templates are hashed and joined.  Where a window agrees, question and
document are laid side by side, also moved by a few words, and the runs in which they agree are
joined.  What stands in the placeholders of a run has to be consistent: a value that the
question repeats there must be repeated in the document as well.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.workspace import materialize

#: Template words in a window, and how many of them may not be placeholders at least.
WINDOW, LEAST_WORDS = 6, 3

#: Shorter questions are looked for word by word, without other values.
LEAST_ASKED = 9

#: Questions of fewer words, such as "Yes", are no leak wherever they stand.
LEAST_EXACT = 3

#: Words that may be put in or left out between two runs of one copy.
NEAR = 3

#: Windows of the questions that are sent to every task; more are joined by a shuffle.
MOST_SENT = 1_000_000

#: Marks before the values that placeholders stand for: numbers, units after them, and names,
#: which are capitalised words inside a sentence.  Each pattern starts with something rare.
MARKS = {
    " (?<![.!?\\s] )(?=\\p{Lu}\\p{Ll})": " \u0003",
    "[0-9]+(?:[.,:/][0-9]+)*": "\u0001$0",
    "(\u0001[0-9.,:/]+) ?(?=(?:[kcm]?m|[km]?g|lbs?|oz|m?l|s|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|foot|feet|inch(?:es)?"
    "|met(?:er|re)s?|lit(?:er|re)s?|grams?|dollars?|euros?|cents?|pounds?|percent)\\b)": "$1 \u0002",
}

#: Every word that is not a placeholder comes after this.
WORD = "\u0004"


def once(value: Column) -> Column:
    """A generated column, so that the value is computed once for a row and not at each use."""
    return F.explode(F.array(value))


def words(text: Column) -> Column:
    """The words of a text in lower case, with marks before values."""
    for pattern, mark in MARKS.items():
        text = F.regexp_replace(text, pattern, mark)
    return _split(text)


def template(text: Column) -> Column:
    """The words of a text in lower case, with every value reduced to its mark."""
    for pattern, mark in MARKS.items():
        text = F.regexp_replace(text, pattern, mark)
    return _split(F.regexp_replace(text, "([\u0001-\u0003])(?:[0-9]+(?:[.,:/][0-9]+)*|\\p{L}+)", "$1"))


def _split(text: Column) -> Column:
    joined = F.regexp_replace(text, "([0-9])[.,:/](?=[0-9])", "$1")  # 1,200 is one number
    return F.array_remove(F.split(F.lower(joined), "[^\\p{L}0-9\u0001-\u0003]+"), "")


def phrases(rows: DataFrame, key: str, size: int) -> DataFrame:
    """``key``, ``place`` and ``window`` (a hash) of every run of ``size`` words as they are."""
    found = rows.select(key, once(_split(F.col("text"))).alias("words")).where(F.size("words") >= size)
    hashed = lambda i: F.struct(i.alias("place"), F.xxhash64(F.slice("words", i + 1, size)).alias("window"))
    return found.select(key, F.inline(F.transform(F.sequence(F.lit(0), F.size("words") - size), hashed)))


def exact_leaks(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """Documents that have all words of a question one after the other, found by its first words; None without questions."""
    asked = items.select("item_id", once(_split(F.col("text"))).alias("asked")).where(F.size("asked") >= LEAST_EXACT)
    asked = asked.withColumn("size", F.least(F.size("asked"), F.lit(WINDOW)))
    first = F.xxhash64(F.slice("asked", F.lit(1), F.col("size"))).alias("window")
    asked = materialize(asked.select("item_id", "asked", "size", F.lit(0).alias("item_place"), F.size("asked").alias("n_asked"), first))
    leaks = None
    for size in sorted(r["size"] for r in asked.select("size").distinct().collect()):
        some = asked.where(F.col("size") == size)
        found = looked_up(phrases(docs, "doc_id", size), some.select("item_id", "item_place", "n_asked", "window"))
        said = docs.join(found, "doc_id").select("doc_id", "hits", once(_split(F.col("text"))).alias("said")).select("doc_id", "said", F.inline("hits"))
        said = said.select("doc_id", "item_id", "n_asked", F.slice("said", F.col("shift") + 1, F.col("n_asked")).alias("said"))
        same = said.join(some.select("item_id", "asked"), "item_id").where(F.col("said") == F.col("asked"))
        same = same.select("doc_id", "item_id", F.col("n_asked").alias("n_words"), F.lit(True).alias("verbatim"))
        leaks = same if leaks is None else leaks.union(same)
    return leaks


def windows(rows: DataFrame, key: str) -> DataFrame:
    """``key``, ``place`` and ``window`` (a hash) of every template window."""
    found = rows.select(key, once(F.transform(template(F.col("text")), lambda w: F.xxhash64(w))).alias("hashes"))
    last = F.size("hashes") - WINDOW
    hashed = lambda i: F.struct(i.alias("place"), F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))).alias("window"))
    return found.where(last >= 0).select(key, F.inline(F.transform(F.sequence(F.lit(0), last), hashed)))


def looked_up(found: DataFrame, asked: DataFrame) -> DataFrame:
    """``doc_id`` and ``hits``: the questions that share a window, and by how much their words are shifted there."""
    few = asked.count() <= MOST_SENT
    hit = F.struct("item_id", (F.col("place") - F.col("item_place")).alias("shift"), "n_asked")
    shared = found.join(F.broadcast(asked) if few else asked, "window").select("doc_id", hit.alias("hit"))
    return materialize(shared.groupBy("doc_id").agg(F.collect_set("hit").alias("hits")))


def beside(docs: DataFrame, found: DataFrame, split: Column) -> DataFrame:
    """For every hit the words of the document that stand beside the question, and ``begin``, the place of the first.

    ``split`` is a struct of arrays of words.  Documents without a hit are not looked at again.
    """
    said = docs.join(found, "doc_id").select("doc_id", "hits", once(split).alias("said"))
    said = said.select("doc_id", "said", F.inline("hits")).withColumn("begin", F.greatest(F.lit(0), F.col("shift") - NEAR))
    parts = [F.slice(F.col("said")[name], F.col("begin") + 1, F.col("n_asked") + 2 * NEAR).alias(f"said_{name}") for name in ("words", "template")]
    return said.select("doc_id", "item_id", "shift", "n_asked", "begin", *parts)


def agreeing_runs(both: DataFrame) -> DataFrame:
    """The places of each question in runs of template words that the document has too, ``moved`` words from the hit.

    Other values at the end of a run may stand there by chance, as what follows a partial copy, so they do not
    count unless the question ends there.  Runs with inconsistent values or few other words are left out.
    """
    key = ["doc_id", "item_id", "shift", "n_asked"]
    across = F.col("shift") + F.col("moved") - F.col("begin")
    same = F.filter(F.sequence(F.lit(0), F.col("n_asked") - 1), lambda k: F.get("item_template", k) == F.get("said_template", k + across))
    laid = both.select(*key, "asked", "item_template", "said_words", across.alias("across"), once(same).alias("same"))
    edge = lambda step: F.filter("same", lambda k, i: F.coalesce(F.get("same", i + step) != k + step, F.lit(True)))
    runs = laid.select(*key, "asked", "item_template", "said_words", "across", F.inline(F.arrays_zip(edge(-1).alias("first"), edge(1).alias("last"))))
    plain = F.filter(F.sequence("first", "last"), lambda k: F.get("item_template", k) >= WORD)
    runs = runs.select("*", once(plain).alias("plain")).where(F.size("plain") >= LEAST_WORDS)
    other = lambda a, b: F.filter(F.sequence(a, b), lambda k: F.get("asked", k) != F.get("said_words", k + F.col("across")))
    before, after = other(F.col("first"), F.get("plain", F.lit(0))), other(F.element_at("plain", -1), F.col("last"))
    first = F.when(F.col("first") == 0, 0).otherwise(F.coalesce(F.array_max(before) + 1, "first"))
    last = F.when(F.col("last") == F.col("n_asked") - 1, F.col("last")).otherwise(F.coalesce(F.array_min(after) - 1, "last"))
    runs = runs.select("*", once(F.sequence(first, last)).alias("places"))
    slots = F.filter("places", lambda k: F.get("item_template", k) < WORD)
    pairs = F.array_distinct(F.transform(slots, lambda k: F.struct(F.get("asked", k).alias("asked"), F.get("said_words", k + F.col("across")).alias("said"))))
    runs = runs.select(*key, "places", once(pairs).alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["asked"])))
    return runs.where(consistent).select(*key, "places", F.forall("pairs", lambda p: p["asked"] == p["said"]).alias("verbatim"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5, least_run: int = 12) -> DataFrame:
    """Documents (``doc_id``, ``text``) that contain questions of ``benchmark`` (``item_id``, ``text``).

    One row for each such pair: ``doc_id``, ``item_id``, ``n_words`` (template words of the question that the document
    has in runs) and ``verbatim`` (whether the placeholders agree too).  Of a question at least ``least_share``
    or ``least_run`` words must agree, and never fewer than nine (eight of nine), which a common phrase such as
    "what is the value of the" does not reach.  Questions of fewer than nine words, and those made mostly of
    placeholders, are found only where all their words stand as they are, since their templates turn up by chance;
    questions of one or two words are never leaks.  Rows without text or id have no leaks; equal questions are reported each.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    worded = items.select("item_id", words(F.col("text")).alias("asked"), template(F.col("text")).alias("item_template"))
    worded = materialize(worded.where(F.size("asked") >= LEAST_ASKED))
    literal = F.size(F.filter(F.slice("item_template", F.col("place") + 1, WINDOW), lambda w: w >= WORD))
    asked = windows(items, "item_id").join(worded, "item_id").where(literal >= LEAST_WORDS)
    asked = materialize(asked.select("item_id", F.col("place").alias("item_place"), F.size("asked").alias("n_asked"), "window"))
    found = looked_up(windows(docs, "doc_id"), asked)
    exact = exact_leaks(docs, items.join(asked.select("item_id").distinct(), "item_id", "left_anti"))

    both = beside(docs, found, F.struct(words(F.col("text")).alias("words"), template(F.col("text")).alias("template"))).join(worded, "item_id")
    runs = agreeing_runs(both.select("*", F.explode(F.sequence(F.lit(-NEAR), F.lit(NEAR))).alias("moved")))
    copies = runs.groupBy("doc_id", "item_id", "shift", "n_asked").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_words"), F.min("verbatim").alias("verbatim")
    )
    beyond_phrases = F.least(F.lit(LEAST_ASKED), F.col("n_asked") - 1)
    enough = F.greatest(beyond_phrases, F.least(F.lit(least_run), F.ceil(F.col("n_asked") * least_share)))
    leaks = copies.where(F.col("n_words") >= enough).select("doc_id", "item_id", "n_words", "verbatim")
    leaks = leaks if exact is None else leaks.union(exact)
    return leaks.groupBy("doc_id", "item_id").agg(F.max("n_words").alias("n_words"), F.max("verbatim").alias("verbatim"))
