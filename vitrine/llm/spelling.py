"""Group spelling variants: words that differ by one letter, and the frequent form that each of them stands for.

Letters are compared in pairs. If two words differ by one edit, then of two
disjoint pairs in one word at least one stands in the other too. So each word
is looked up by two pairs only, its pivots: disjoint ones, chosen among its
three rarest so that they are as rare as possible together. They are looked up
among the three rarest pairs of the other words, which is enough: of two words,
the one whose three pairs end earlier in the order of rarity finds the other by
its pivots, or is found.

The place of a pivot limits what may differ. Either the edit is behind the
first pivot, and all letters up to there are equal, or it is before the second,
and all from there on are. Of the letters on the other side half are equal too,
and words are compared only if they agree in all of these.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import ascii_lower_word

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: With one edit allowed and pairs of letters, an edit spoils two pairs at most, so three are kept.
PREFIX = 3


def word_counts(documents: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, its occurrences in all texts, for words of so many letters and occurrences. Only A-Z are lower-cased."""
    words = F.regexp_extract_all(F.col("text"), F.lit(LETTERS), F.lit(0))
    return (
        documents.select(F.explode(F.filter(words, lambda w: F.length(w) >= least_letters)).alias("word"))
        .groupBy(ascii_lower_word(F.col("word")).alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    )


def _pivots(pairs: Column) -> Column:
    """Two disjoint ones of the three rarest pairs, in order of place, that are least frequent together.

    The best choice that ends at a pair is that pair with the rarest one that
    ends before it begins.
    """
    by_place = F.array_sort(F.transform(pairs, lambda p: F.struct(p["at"].alias("at"), p["n"].alias("n"), p["pair"].alias("pair"))))
    ending = F.transform(by_place, lambda last: F.struct(
        F.array_min(F.transform(F.filter(by_place, lambda p: p["at"] + 2 <= last["at"]), lambda p: F.struct(p["n"], p["at"], p["pair"]))).alias("first"),
        last.alias("last"),
    ))
    choices = F.transform(F.filter(ending, lambda c: c["first"].isNotNull()), lambda c: F.struct(
        (c["first"]["n"] + c["last"]["n"]).alias("n"),
        F.array(
            F.struct(c["first"]["at"].alias("at"), c["first"]["pair"].alias("pair")), F.struct(c["last"]["at"].alias("at"), c["last"]["pair"].alias("pair"))
        ).alias("pivots"),
    ))
    return F.array_min(choices)["pivots"]


def _keys(word: Column, at: Column, rest: Column, first: Column) -> list[Column]:
    """What is left of a word if an edit behind the pair at ``at`` spares ``first`` letters after it, or spoils one of them.

    ``rest`` is the number of letters behind the pair before the edit.
    """
    start = F.substring(word, F.lit(1), at + 2 + first)
    end = F.substring(word, F.length(word) - (rest - first) + 1, rest - first)
    return [F.xxhash64(at, start), F.xxhash64(at, F.substring(word, F.lit(1), at + 2), F.lit("-"), end)]


def _half(rest: Column) -> Column:
    return F.greatest(F.floor((rest - 1) / 2), F.lit(0)).cast("int")


def _asked(word: Column, at: Column) -> Column:
    rest = F.length(word) - at - 2
    return F.array(*_keys(word, at, rest, _half(rest)))


def _held(word: Column, at: Column) -> Column:
    """The keys by which words of this length, or a letter shorter or longer, ask for this one."""
    own = F.length(word) - at - 2
    return F.array(*(key for by in (-1, 0, 1) for key in _keys(word, at, own + by, _half(own + by))))


def one_edit_apart(words: DataFrame) -> DataFrame:
    """Pairs (word, near), both ways round, of distinct words of four letters or more that differ by one letter inserted, deleted or replaced."""
    length = F.length("word")
    # A pair that stands at several places counts as a whole: with one of its places, all are among the rarest.
    sorted_pairs = F.array_sort(F.collect_list(F.struct("n", "pair", "at")))
    last = F.get("pairs", F.lit(PREFIX - 1))
    rarest = F.filter("pairs", lambda p: F.struct(p["n"], p["pair"]) <= F.struct(last["n"], last["pair"]))
    places = words.select("word", F.posexplode(F.transform(
        F.sequence(F.lit(1), length - 1), lambda i: F.substring(F.col("word"), i, F.lit(2))
    )).alias("at", "pair"))
    frequent = places.groupBy("pair").agg(F.count("*").alias("n"))
    chosen = (
        places.join(frequent, "pair").groupBy("word").agg(sorted_pairs.alias("pairs"))
        .select("word", length.alias("length"), rarest.alias("rarest"), _pivots(F.slice("pairs", 1, PREFIX)).alias("pivots")).checkpoint()
    )
    backwards = lambda p: F.struct((F.col("length") - p["at"] - 2).alias("at"))
    asked = F.concat(
        _asked(F.col("word"), F.get("pivots", F.lit(0))["at"]), _asked(F.reverse("word"), backwards(F.get("pivots", F.lit(1)))["at"])
    )
    held = F.flatten(F.transform("rarest", lambda p: F.concat(
        _held(F.col("word"), p["at"]), _held(F.reverse("word"), backwards(p)["at"])
    )))
    met = (
        chosen.select("word", F.explode(F.array_distinct(asked)).alias("key"))
        .join(chosen.select(F.col("word").alias("near"), F.explode(F.array_distinct(held)).alias("key")), "key")
        .where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    )
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return met.select(F.explode(both).alias("p")).select("p.*").distinct()


def spelling_variants(counts: DataFrame, times: int = 10) -> DataFrame:
    """word, n, its n_near words one edit away, the form it stands for with form_n, and its root.

    ``counts`` has distinct words of four letters or more, and n. A word's form is its most frequent near
    word, of equal ones the first by code points, if that is ``times`` as
    frequent as the word or more, else null. The root is the last form that
    forms lead to, or the word itself. ``times`` is 2 or more. Null words are left out.
    """
    counts = counts.where(F.col("word").isNotNull()).select("word", "n").checkpoint()
    near = one_edit_apart(counts.select("word")).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    holds = -F.col("best.less") >= times * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(holds, F.col("best.near")).alias("form"), F.when(holds, -F.col("best.less")).alias("form_n"),
    ).checkpoint()

    def further(links: DataFrame, _: int) -> DataFrame:
        """Each word linked twice as far."""
        then = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        return links.join(then, "root", "left").select("word", F.coalesce("next", "root").alias("root"))

    # The last of several forms is times ** steps as frequent as the word, which counts below 2 ** 63 limit.
    doublings = math.ceil(math.log2(63 / math.log2(times)))
    roots = reduce(further, range(doublings), forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
