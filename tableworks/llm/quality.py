"""Quality rules by distribution divergence, in built-in Spark functions alone.

A document's shares of character classes and of common words are compared with those of
prose in each language by their Jensen-Shannon distance. Shouting, symbol noise and tables
lie far from prose in one of the two. The references are fitted on documents labelled good.
The distances of short texts say little, so documents under a minimum length are judged by
the plain rules only: enough words, and not mostly repeats.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableworks.tables import read_table

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_MARK = r"[.,;:!?'\"()\-]"

#: Shares of character classes in ordinary prose, about alike in the languages below:
#: capital letters, symbols, punctuation marks, white space, all others.
CHARACTER_SHARES = (0.025, 0.001, 0.03, 0.16, 0.784)

#: Shares of the commonest words among all words of ordinary prose, by language.
WORD_SHARES = {
    "en": {"the": 0.06, "of": 0.03, "and": 0.03, "to": 0.025, "in": 0.02, "a": 0.02, "is": 0.01, "that": 0.01},
    "fr": {"de": 0.05, "la": 0.03, "le": 0.025, "et": 0.025, "les": 0.02, "des": 0.02, "en": 0.015, "un": 0.01},
    "de": {"der": 0.035, "die": 0.035, "und": 0.03, "in": 0.02, "den": 0.015, "das": 0.01, "von": 0.01, "zu": 0.01},
    "es": {"de": 0.06, "la": 0.04, "que": 0.03, "el": 0.03, "en": 0.025, "y": 0.025, "los": 0.015, "se": 0.01},
}



class Reference(NamedTuple):
    """Shares of the character classes and of the commonest words in one language's prose."""

    characters: tuple[float, ...]
    words: dict[str, float]


#: References for languages without enough labelled documents.
PROSE = {language: Reference(CHARACTER_SHARES, shares) for language, shares in WORD_SHARES.items()}

#: Most documents that references are fitted on, least documents of a language, and words in a reference.
MAX_EXAMPLES = 2_000
MIN_EXAMPLES = 50
COMMON_WORDS = 8

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Words that a document needs for its distances to count.
MIN_WORDS_COMPARED = 50
#: Most that the distances of characters and of words may add up to.
MAX_DISTANCE = 0.35


def jensen_shannon(shares: list[Column], reference: list[float]) -> Column:
    """The Jensen-Shannon distance, 0 to 1, between two distributions over the same classes."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    total = F.lit(0.0)
    for share, expected in zip(shares, reference):
        total = total + part(share, F.lit(expected)) + part(F.lit(expected), share)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def _repeated_words() -> Column:
    """Words in three-word windows found at least twice, from ``windows``, the windows' hashes.

    Windows are sorted by hash so that equal ones are neighbours; the places of those are
    sorted again, and each counts the words up to the next one, three at most.
    """
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def places(sorted_windows: Column) -> Column:
        same = F.filter(sorted_windows, lambda x, k: F.coalesce(x["w"] == F.get(sorted_windows, k - 1)["w"], F.lit(False))
                        | F.coalesce(x["w"] == F.get(sorted_windows, k + 1)["w"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))),
                           F.lit(0), lambda a, b: a + b)

    # A transform over an array of one value computes that value once for all its uses.
    found = F.transform(F.transform(F.array(placed), places), covered)[0]
    return F.when(F.size(F.array_distinct("windows")) < F.size("windows"), found).otherwise(0)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, _SPACE, -1), lambda w: w != "")


def _character_classes(chars: Column, word_chars: Column, symbols: Column, capitals: Column, marks: Column) -> list[Column]:
    """Characters of each class, in the order of ``CHARACTER_SHARES``."""
    classes = [capitals, symbols, marks, chars - word_chars]
    return [*classes, chars - sum(classes[1:], classes[0])]


def fit_references(docs: DataFrame, labels: DataFrame) -> dict[str, Reference]:
    """References by language, from documents labelled good and not toxic.

    Takes ``doc_id``, ``text`` and ``lang`` of ``docs`` and ``doc_id``, ``quality`` and ``toxic``
    of ``labels``. Shares are means over at most ``MAX_EXAMPLES`` labelled documents, picked by
    hash of their id. Languages with fewer than ``MIN_EXAMPLES`` of them keep their reference in
    ``PROSE``, if any; so do all if there are no labels.
    """
    good = labels.where("quality = 1 AND toxic = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    good = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    texts = docs.select("doc_id", "lang", "text").join(F.broadcast(good), "doc_id")
    texts = texts.select("lang", "text", _words(F.col("text")).alias("words")).where(
        (F.size("words") >= MIN_WORDS) & F.col("lang").isNotNull())
    classes = _character_classes(F.length("text"), F.length(F.array_join("words", "")), F.regexp_count("text", F.lit(_SYMBOL)),
                                 F.regexp_count("text", F.lit(r"\p{Lu}")), F.regexp_count("text", F.lit(_MARK)))

    def share(is_word: bool, name: Column, value: Column) -> Column:
        return F.struct(F.lit(is_word).alias("is_word"), name.alias("name"), value.alias("share"))

    shares = F.concat(F.array(*(share(False, F.lit(str(k)), c / F.length("text")) for k, c in enumerate(classes))),
                      F.transform("words", lambda w: share(True, w, 1 / F.size("words"))))
    totals = texts.select("lang", F.inline(shares)).groupBy("lang", "is_word", "name").agg(
        F.sum("share").alias("total"), F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang", "is_word").orderBy(F.desc(F.round("total", 6)), "name"))
    found: dict[str, tuple[dict, dict, int]] = {}
    for row in totals.withColumn("place", place).where(F.col("place") <= COMMON_WORDS).collect():
        characters, words, n = found.get(row.lang, ({}, {}, 0))
        (words if row.is_word else characters)[row.name] = row.total
        found[row.lang] = characters, words, n if row.is_word else row.n
    return PROSE | {
        language: Reference(tuple(round(characters[k] / n, 6) for k in sorted(characters)),
                            {word: round(total / n, 6) for word, total in sorted(words.items())})
        for language, (characters, words, n) in sorted(found.items()) if n >= MIN_EXAMPLES}


def measure(docs: DataFrame, references: dict[str, Reference] = PROSE, text_column: str = "text") -> DataFrame:
    """Every row as ``row``, with its counts, distance and verdict beside it.

    Null texts have no words. ``distance`` is that of characters plus that of words, to the
    language whose prose is nearest. ``base_failed`` is the verdict of the plain rules; ``kept``
    is false if they fail or if the distance is too large.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = docs.select(F.struct("*").alias("row"), text.alias("text"), _words(text).alias("words"))
    common = sorted({word for reference in references.values() for word in reference.words})
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    last = F.size("words") - 3
    docs = docs.select(
        "row", F.size("words").cast("long").alias("n_words"), F.length("text").alias("chars"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count("text", F.lit(_MARK)).alias("marks"), lines.alias("lines"),
        F.filter("words", lambda w: w.isin(*common)).alias("common"),
        F.when(last < 0, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).alias("windows"))

    chars = F.greatest("chars", F.lit(1))
    classes = _character_classes(*(F.col(name) for name in ("chars", "word_chars", "n_symbols", "capitals", "marks")))
    counts = [F.size("common") - F.size(F.array_remove("common", word)) for word in common]
    docs = docs.select(
        "row", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words().cast("long").alias("n_repeat_words"),
        F.struct(*((c / chars).alias(f"c{k}") for k, c in enumerate(classes))).alias("characters"),
        F.struct(*(count.alias(f"w{k}") for k, count in enumerate(counts))).alias("counts"))

    words = F.greatest("n_words", F.lit(1))
    distances = []
    for characters, shares in references.values():
        own = [F.col("counts")[f"w{common.index(word)}"] / words for word in shares]
        distances.append(jensen_shannon([F.col("characters")[f"c{k}"] for k in range(len(characters))], list(characters))
                         + jensen_shannon([*own, 1 - sum(own[1:], own[0])], [*shares.values(), 1 - sum(shares.values())]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    docs = docs.select("*", F.array_min(F.array(*distances)).alias("distance"), failed.alias("base_failed")).drop("characters", "counts")
    far = F.col("distance") > MAX_DISTANCE
    return docs.withColumn("kept", ~F.col("base_failed") & ~((F.col("n_words") >= MIN_WORDS_COMPARED) & far))


def keep_prose(docs: DataFrame, references: dict[str, Reference] = PROSE, text_column: str = "text") -> DataFrame:
    """The rows that pass all rules, with their columns as they are."""
    # A filter would be pushed below the measuring projections and repeat their work for each
    # use of a column; exploding no or one row isn't.
    return measure(docs, references, text_column).select(F.explode(F.when(F.col("kept"), F.array("row"))).alias("row")).select("row.*")


def document_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distance and verdict of every document."""
    docs = read_table(spark, folder, "documents")
    references = fit_references(docs, read_table(spark, folder, "labels"))
    return measure(docs.select("doc_id", "text"), references).select("row.doc_id", "*").drop("row")
