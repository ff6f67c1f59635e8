"""Find secrets in texts by their form, and by how random their characters are.

Passwords, access keys and long hexadecimal numbers are known by patterns.
Other long tokens are read in the encoding that their characters fit and put
to three tests: whether the alphabet is used evenly (chi-squared), whether
high and low characters alternate (runs), and whether neighbours are
unrelated (serial correlation). Short tokens say less than long ones, so
tokens compete only with others of similar length when those that can't be
random are sorted out at a fixed false-discovery rate. The rest are secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: What each kind of secret looks like, in the order in which kinds at one place are listed.
PATTERNS = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{12,}", "hex": r"[0-9a-f]{32,}"}
LEAST_ASSIGNED = 8
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
HEX_ALPHABET = "0123456789abcdef"
ALPHANUMERIC = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
BASE64_ALPHABET = ALPHANUMERIC + "+/"
KINDS = [*PATTERNS, "random"]
FALSE_DISCOVERIES = 0.05
_BINS, _LENGTH_CLASS = 300, 8
_MATCHES = "array<struct<kind: int, gap: int, token: string>>"
_SPAN = "array<struct<start: int, kind: int, end: int>>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches of a kind in order, each with the number of code points since the match before."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(found, between, lambda token, gap: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), F.char_length(gap).alias("gap"), token.alias("token")
    ))
    # What follows the last match comes without a token.
    return F.when(text.rlike(pattern), F.filter(pairs, lambda m: m["token"].isNotNull())).otherwise(F.array())


def _spans(found: DataFrame) -> DataFrame:
    """row, start, kind, end and token of the known secrets, and of long tokens that touch none of them.

    ``found`` has row and matches. Running sums give the places, and running
    bounds what touches, so the work grows with the number of matches only.
    """
    upto = lambda window: window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_token = F.col("kind") == KINDS.index("random")
    value = F.regexp_extract("token", ASSIGNED, 2)
    counts = F.when(F.col("kind") == KINDS.index("assign"), F.char_length(value) >= LEAST_ASSIGNED).when(
        is_token, F.col("token").rlike("[0-9]") & F.col("token").rlike("[A-Za-z]")
    ).otherwise(True)
    placed = (
        found.select("row", F.posexplode("matches").alias("number", "match")).select("row", "number", "match.*").repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.char_length("token")).over(upto(Window.partitionBy("row", "kind").orderBy("number"))).cast("int"))
        .withColumn("start", F.col("end") - F.char_length("token")).where(counts)
    )
    by_row = Window.partitionBy("row")
    known_end = F.max(F.when(~is_token, F.col("end"))).over(upto(by_row.orderBy("start", "kind")))
    next_known = F.min(F.when(~is_token, F.col("start"))).over(upto(by_row.orderBy(F.desc("start"), F.desc("kind"))))
    touches = F.coalesce(known_end > F.col("start"), F.lit(False)) | F.coalesce(next_known < F.col("end"), F.lit(False))
    return placed.withColumn("touches", touches).where(~is_token | ~F.col("touches")).select("row", "start", "kind", "end", "token")


def _tail(z: Column) -> Column:
    """The chance of a standard normal value above z, by a logistic approximation."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070565992 * z * z * z, F.lit(690.0))))


def _chance_if_random(tokens: DataFrame) -> DataFrame:
    """``tokens`` (token) with ``chance``: how often a random token looks this uneven, by its worst test."""
    is_hex = F.col("token").rlike("^[0-9a-fA-F]+$")
    alphabet = F.when(is_hex, HEX_ALPHABET).when(F.col("token").rlike("[+/_-]"), BASE64_ALPHABET).otherwise(ALPHANUMERIC)
    plain = F.when(is_hex, F.lower("token")).otherwise(F.translate("token", "-_", "+/"))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    middle = (F.length(alphabet) - 1) / 2
    n = F.col("n")
    values = tokens.withColumn("alphabet", alphabet).withColumn("plain", plain).withColumn("middle", middle).withColumn(
        "x", F.transform(F.filter(F.split("plain", ""), lambda c: c != ""),
                         lambda c: (F.instr(F.col("alphabet"), c) - 1 - F.col("middle")).cast("double"))
    ).withColumn("n", F.size("x").cast("double")).withColumn("next", F.slice("x", 2, F.size("x")))
    size = F.length("alphabet")
    often = lambda c: (n - F.length(F.replace("plain", c, F.lit("")))).cast("double")
    squares = total(F.transform(F.array_distinct(F.filter(F.split("plain", ""), lambda c: c != "")), lambda c: often(c) * often(c)))
    chi = squares * size / n - n
    high = F.size(F.filter("x", lambda v: v > 0)).cast("double")
    changes = total(F.zip_with("next", F.slice("x", 1, F.size("next")), lambda a, b: F.when((a > 0) != (b > 0), 1.0).otherwise(0.0)))
    products = total(F.zip_with("next", F.slice("x", 1, F.size("next")), lambda a, b: a * b))
    measured = values.select(*tokens.columns, "n", (size - 1).alias("freedom"), chi.alias("chi"), high.alias("high"), changes.alias("changes"),
                             F.try_divide(products, total(F.transform("x", lambda v: v * v))).alias("correlation"))
    # The cube root of chi-squared over its degrees of freedom is nearly normal.
    spread_of_chi = 2 / (9 * F.col("freedom"))
    even = _tail((F.cbrt(F.col("chi") / F.col("freedom")) - (1 - spread_of_chi)) / F.sqrt(spread_of_chi))
    pairs = 2 * F.col("high") * (n - F.col("high"))
    spread = F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))
    runs = F.when(spread > 0, 2 * _tail(F.abs(F.col("changes") - pairs / n) / spread)).otherwise(0.0)
    serial = 2 * _tail(F.abs("correlation") * F.sqrt(n))
    return measured.withColumn("chance", F.least(F.lit(1.0), 3 * F.least(even, runs, serial))).drop("freedom", "chi", "high", "changes", "correlation", "n")


def _least_chances(tokens: DataFrame, rate: float) -> dict[int, float]:
    """Per class of length, the chance up to which tokens are held not to be random.

    The Benjamini-Hochberg rule on counts by tenth of a decade: a few hundred
    rows for each class.
    """
    rows = tokens.groupBy("length_class", "bin").count().collect()
    limits = {}
    for length_class in {r["length_class"] for r in rows}:
        own = sorted(((r["bin"], r["count"]) for r in rows if r["length_class"] == length_class), reverse=True)
        everyone, so_far, limit = sum(n for _, n in own), 0, -1.0
        for bin_, count in own:
            so_far += count
            if 10 ** (-bin_ / 10) <= rate * so_far / everyone:
                limit = bin_
        limits[length_class] = limit
    return limits


def secret_places(documents: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """doc_id and secrets, an array of (start, kind, end) by start, then kind, for each document row.

    ``documents`` has doc_id and text; other columns are ignored. Places are
    code points from 0, the end exclusive; ``kind`` is a place in ``KINDS``.
    Random tokens that touch a secret of another kind are left out. A null
    text is empty.
    """
    text = F.coalesce("text", F.lit(""))
    forms = PATTERNS | {"random": TOKEN}
    found = documents.select("doc_id", *(_matches(text, kind, pattern).cast(_MATCHES).alias(kind) for kind, pattern in forms.items())).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*forms).alias("matches")
    ).checkpoint()
    spans = _spans(found).checkpoint()
    is_token = F.col("kind") == KINDS.index("random")
    tokens = _chance_if_random(spans.where(is_token)).select(
        "row", "start", "kind", "end", F.floor(F.log2(F.length("token")) * F.lit(_LENGTH_CLASS / 4)).cast("int").alias("length_class"),
        F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-30)))), F.lit(_BINS)).cast("int").alias("bin"),
    ).checkpoint()
    limits = _least_chances(tokens, rate)
    random = F.lit(False)
    for length_class, limit in limits.items():
        random = random | ((F.col("length_class") == length_class) & ((F.col("bin") < limit) | F.lit(limit < 0)))
    place = ("row", "start", "kind", "end")
    secrets = spans.where(~is_token).select(*place).unionByName(tokens.where(random).select(*place)).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("secrets")
    )
    return found.select("row", "doc_id").join(secrets, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(_SPAN)).alias("secrets")
    )
