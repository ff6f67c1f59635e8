"""Remove lines that stand elsewhere already, word for word or nearly so.

Lines are compared in lower case and with single blanks. Equal lines are
grouped first. Each distinct line then gets a sketch of all its words: sixteen
MinHash values, for which a word counts the more the longer it is. Lines that
agree in four values of a set meet. Of the lines that meet, each is compared by
edit distance with one, then with all of those not yet connected with it. Of
each connected group only the first occurrence stays.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components

#: A sketch is four longs of four values, 16 bits each.
ROWS, LANE_BITS = 4, 16
#: Words of 0, 2, 4, and 6 letters or more begin a class; each class counts twice as much as the one before.
CLASSES = 4
#: Lines that meet are compared if they seem to agree in so many of the sixteen values.
LEAST_AGREED = 7
#: About so many lines of a key are compared with all its others in one task.
DEALT = 1000
#: Shorter lines are only removed if they are equal.
LEAST_WORDS = 5
#: Keys shared by several lines, and places of lines, are sent to every executor up to this number (24 to 40 MB), else joined by shuffle.
MOST_BROADCAST = 1_000_000

_draw = random.Random(11)
_MASKS = [[_draw.getrandbits(63) for _ in range(ROWS)] for _ in range(ROWS)]
#: For each key, the lane it takes from each row: any two keys have at most one value in common.
_LANES = [[product ^ shift for product in products] for products in ((0, 1, 2, 3), (0, 2, 3, 1), (0, 3, 1, 2)) for shift in range(ROWS)]


def _long(bits: int) -> Column:
    """These 64 bits as a signed long."""
    return F.lit(bits - (1 << 64) if bits >> 63 else bits).cast("long")


def _either(values: list[Column]) -> Column:
    return reduce(Column.bitwiseOR, values)


def _least(mask: int) -> Column:
    """A MinHash value of the word hashes in columns class0, class1 and so on."""
    return F.least(*(
        F.shiftright(F.array_min(F.transform(f"class{i}", lambda w: w.bitwiseXOR(F.lit(mask)))), i) for i in range(CLASSES)
    ))


def _sketch_row(masks: list[int]) -> Column:
    lane = lambda mask: F.shiftright(_least(mask), 8).bitwiseAND(F.lit((1 << LANE_BITS) - 1))
    return _either([F.shiftleft(lane(mask), LANE_BITS * i) for i, mask in enumerate(masks)])


def _words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), " "), "")


def _hashed(word: Column) -> Column:
    """A positive hash of the word, with its class in the lowest two bits."""
    size = F.least(F.floor(F.length(word) / 2), F.lit(CLASSES - 1)).cast("long")
    return F.xxhash64(word).bitwiseAND(F.lit((1 << 63) - CLASSES)).bitwiseOR(size)


def _lines(documents: DataFrame) -> DataFrame:
    """Place, identity, length and sketch of every line that isn't blank."""
    of_class = lambda i: F.when(
        F.size("words") >= LEAST_WORDS, F.filter("words", lambda w: w.bitwiseAND(F.lit(CLASSES - 1)) == i)
    ).alias(f"class{i}")
    return (
        documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .where(F.trim("line") != "")
        .select("doc_id", "line_no", F.length(F.replace("line", F.lit(" "))).alias("letters"),
                F.transform(_words(F.col("line")), _hashed).alias("words"))
        .select(
            F.struct("doc_id", "line_no").alias("place"),
            F.xxhash64("words").alias("line_id"), F.xxhash64(F.lit(1), "words").alias("check"),
            (F.col("letters") + F.size("words") - 1).alias("length"), *(of_class(i) for i in range(CLASSES)),
        )
        .select("place", "line_id", "check", "length", *(_sketch_row(masks).alias(f"row{i}") for i, masks in enumerate(_MASKS)))
    )


def _keys() -> Column:
    """One key for each choice of four values of the sketch."""
    lane = lambda row, at: F.col(f"row{row}").bitwiseAND(_long(((1 << LANE_BITS) - 1) << (LANE_BITS * at)))
    return F.array(*(
        F.xxhash64(F.lit(number), _either([lane(row, at) for row, at in enumerate(lanes)])) for number, lanes in enumerate(_LANES)
    ))


def _digest() -> Column:
    """Four bits of each value of the sketch."""
    return _either([F.col(f"row{row}").bitwiseAND(_long(0x000F000F000F000F << (4 * row))) for row in range(ROWS)])


def _comparable(pairs: DataFrame, similarity: float) -> DataFrame:
    """The different pairs of ``one`` and ``two`` whose lengths allow this edit similarity and whose sketches mostly agree."""
    differs = F.col("one.digest").bitwiseXOR(F.col("two.digest"))
    for bits in (1, 2):
        differs = differs.bitwiseOR(F.shiftrightunsigned(differs, bits))
    agreed = 16 - F.bit_count(differs.bitwiseAND(F.lit(0x1111111111111111)))
    fits = F.least("one.length", "two.length") >= similarity * F.greatest("one.length", "two.length") - 1e-9
    return pairs.where(fits & (agreed >= LEAST_AGREED)).select(
        F.least("one.line", "two.line").alias("line"), F.greatest("one.line", "two.line").alias("other")
    ).distinct()


def _sent_if_few(rows: DataFrame, places: str) -> DataFrame:
    """``rows``, written, with a hint to send them to every executor if their arrays of ``places`` are small together."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if (rows.agg(F.sum(F.size(places))).first()[0] or 0) <= MOST_BROADCAST else rows


def _texts(documents: DataFrame, lines: DataFrame) -> DataFrame:
    """line_id and words of ``lines``, which have a line_id and a place."""
    asked = lines.groupBy("place.doc_id").agg(F.collect_set(F.struct("place.line_no", "line_id")).alias("asked"))
    return (
        documents.select("doc_id", "text").join(_sent_if_few(asked, "asked"), "doc_id")
        .select("asked", F.split("text", "\n").alias("lines"))
        .select(F.explode(F.transform("asked", lambda at: F.struct(at["line_id"].alias("line_id"), F.get("lines", at["line_no"]).alias("line")))).alias("at"))
        .select("at.line_id", _words(F.col("at.line")).alias("words"))
        .dropDuplicates(["line_id"])
    )


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _within(a: Column, b: Column, most: Column) -> Column:
    return F.call_function("levenshtein", a, b, most) >= 0


def _symbols(words: Column) -> Column:
    """One character for each word, by its hash, so that an edit of a word is an edit of a character."""
    code = lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(0xD7FF)) + 1), 4, "0")
    return F.decode(F.unhex(F.array_join(F.transform(words, code), "")), "UTF-16BE")


def _most_edits_in_place(a: Column, b: Column) -> Column:
    """The letters to edit, at most, if every word is exchanged for the one at its place in the other line."""
    exchanged = lambda x, y: F.when(x.eqNullSafe(y), 0).otherwise(F.greatest(F.length(x), F.length(y)) + 1)
    return F.aggregate(F.zip_with(a, b, exchanged), F.lit(0), lambda total, n: total + n)


def _without_equal_start(pair: Column) -> Column:
    """Both arrays of words, reversed, less the words on which they agree from the start."""
    differs = F.array_position(F.zip_with(pair["a"], pair["b"], lambda x, y: ~x.eqNullSafe(y)), True)
    first = F.when(differs == 0, F.size(pair["a"]) + 1).otherwise(differs).cast("int")
    rest = lambda words, at: F.reverse(F.slice(words, at, F.size(words)))
    return _let(first, lambda at: F.struct(rest(pair["a"], at).alias("a"), rest(pair["b"], at).alias("b")))


def _alike(pairs: DataFrame, similarity: float) -> DataFrame:
    """The rows whose lines ``a`` and ``b``, arrays of words, have this edit similarity or more.

    Exchanging words place by place bounds the edits from above. So does the
    number of words to edit, times the longest word. Where both bounds are too
    high, what lies between the equal words at both ends is compared letter by
    letter.
    """
    length = lambda words: F.length(F.array_join(words, " "))
    longest = F.array_max(F.transform(F.concat("a", "b"), lambda w: F.length(w)))
    most = F.floor((1 - similarity) * F.greatest(length(F.col("a")), length(F.col("b"))) + 1e-9).cast("int")
    compared = pairs.withColumn("most", most).withColumn("most_words", F.floor(F.col("most") / (longest + 1)).cast("int"))
    in_place = _most_edits_in_place(F.col("a"), F.col("b")) <= F.col("most")
    few_words = _within(_symbols(F.col("a")), _symbols(F.col("b")), F.col("most_words"))
    letters = lambda words: F.array_join(F.transform(words, lambda w: F.concat(F.lit(" "), w)), "")
    few_letters = _let(
        _let(F.struct("a", "b"), _without_equal_start),
        lambda pair: _let(_without_equal_start(pair), lambda rest: _within(letters(rest["a"]), letters(rest["b"]), F.col("most"))),
    )
    return compared.where(in_place | few_words | few_letters)


def _linked(documents: DataFrame, distinct: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` of line_ids whose texts have at least this edit similarity."""
    pairs = pairs.checkpoint()
    paired = pairs.select(F.explode(F.array("line", "other")).alias("line_id")).distinct()
    texts = _texts(documents, distinct.select("line_id", "place").join(paired, "line_id")).checkpoint()
    one, two = (texts.select(F.col("line_id").alias(key), F.col("words").alias(side)) for key, side in (("line", "a"), ("other", "b")))
    return _alike(pairs.join(one, "line").join(two, "other"), similarity).select("line", "other").checkpoint()


def _links(documents: DataFrame, distinct: DataFrame, similarity: float) -> DataFrame:
    """Pairs of line_ids that connect all lines that meet and have at least this edit similarity."""
    sketched = distinct.where(F.col("row0").isNotNull())
    keyed = sketched.select(F.col("line_id").alias("line"), "length", _digest().alias("digest"), F.explode(_keys()).alias("key"))
    hubs = (
        keyed.groupBy("key").agg(F.min("line").alias("hub"), F.count("*").alias("lines"))
        .where(F.col("lines") > 1).drop("lines").checkpoint()
    )
    hubs = F.broadcast(hubs) if hubs.count() <= MOST_BROADCAST else hubs
    met = keyed.join(hubs, "key").select("key", "hub", F.struct("line", "length", "digest").alias("at")).checkpoint()
    first = met.where(F.col("at.line") == F.col("hub")).select("hub", F.col("at").alias("two")).distinct()
    with_hub = met.where(F.col("at.line") != F.col("hub")).select("hub", F.col("at").alias("one")).distinct().join(first, "hub")
    compared = _comparable(with_hub, similarity).checkpoint()
    links = _linked(documents, distinct, compared, similarity)

    # Lines of one key that the hub has not connected are all compared with each other. Most are in one part, and those
    # of the others are compared with every line, so that lines which are connected already are not paired.
    parts = connected_components(links).select(F.col("node").alias("line"), "component")
    met = met.select("key", F.col("at.line").alias("line"), "at").join(parts, "line", "left").select(
        "key", "at", F.coalesce("component", "line").alias("part")
    )
    largest = met.groupBy("key", "part").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"), (F.sum("n") - F.max("n")).alias("others")
    ).where(F.col("others") > 0).select("key", "largest", F.floor(F.col("others") / DEALT).alias("last"))
    met = met.join(largest, "key").checkpoint()
    others = met.where(F.col("part") != F.col("largest")).select(
        "key", F.pmod(F.xxhash64("at.line"), F.col("last") + 1).alias("dealt"), F.col("part").alias("own"), F.col("at").alias("one")
    )
    every = met.select("key", F.explode(F.sequence(F.lit(0).cast("long"), "last")).alias("dealt"), "part", F.col("at").alias("two"))
    across = others.join(every, ["key", "dealt"]).where(F.col("own") != F.col("part")).select("one", "two")
    across = _comparable(across, similarity).join(compared, ["line", "other"], "left_anti")
    return links.unionByName(_linked(documents, distinct, across, similarity))


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id and removed, the numbers (from 0) of its lines that occur elsewhere first, where there are any.

    The first occurrence is the one of smallest doc_id, then line number.
    Blank lines are never listed, nor lines of documents without an id.
    """
    lines = _lines(documents.where(F.col("doc_id").isNotNull())).checkpoint()
    distinct = lines.groupBy("line_id", "check").agg(
        F.min("place").alias("place"), F.max("place").alias("last"), F.first("length").alias("length"),
        *(F.first(f"row{i}").alias(f"row{i}") for i in range(ROWS)),
    ).checkpoint()
    groups = connected_components(_links(documents, distinct, similarity))
    members = distinct.join(groups, F.col("line_id") == F.col("node"))
    firsts = members.groupBy("component").agg(F.min("place").alias("kept"))
    alike = members.join(firsts, "component").select("line_id", "check", "kept")
    alone = distinct.where(F.col("place") != F.col("last")).join(groups, F.col("line_id") == F.col("node"), "left_anti")
    repeated = alike.unionByName(alone.select("line_id", "check", F.col("place").alias("kept")))
    return (
        lines.select("line_id", "check", "place").join(repeated, ["line_id", "check"]).where(F.col("place") != F.col("kept"))
        .groupBy("place.doc_id").agg(F.collect_set("place.line_no").alias("removed"))
    )


def without_repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` with repeated lines taken out of their texts, and a last column ``removed_lines``.

    ``documents`` has doc_id and text; other columns stay as they are. A null
    text stays null. A text whose every line is removed becomes empty. Rows
    that repeat a doc_id are one document, and keep the same lines.
    """
    removed = _sent_if_few(repeated_lines(documents, similarity), "removed").select(F.struct("doc_id", "removed").alias("__repeated"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__repeated.removed"))
    text = F.when(F.col("__repeated").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n")
    )
    joined = documents.join(removed, F.col("doc_id") == F.col("__repeated.doc_id"), "left").withColumn(
        "__lines", F.when(F.col("__repeated").isNotNull(), F.split("text", "\n"))
    )
    return joined.select(
        *(text.alias(c) if c == "text" else F.col(c) for c in documents.columns),
        F.coalesce(F.size("__repeated.removed"), F.lit(0)).alias("removed_lines"),
    )
