"""Accept or block URLs by host and path rules, and by character models where no rule fits.

The URLs that a rule decides are the training data: one variable-order Markov model of characters
for the accepted ones, one for the blocked ones.  Each estimate is smoothed with the next shorter
context, down to a uniform guess.  A URL without a rule goes to the model that explains it better
per character, with a threshold that is calibrated on the URLs that rules decide.

Everything runs as DataFrame functions.  Counts are kept by character sequence, so they grow with the
variety of the URLs.  Each distinct sequence is judged once, and the URLs look up its result; the tables
are broadcast only while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eddy.llm.native_text import broadcast_if_small
from eddy.session import work_dir

#: Longest character sequence counted: a context of three characters and the next one.
ORDER = 4
#: Weight of the shorter context, in characters seen.
SMOOTHING = 4.0
#: Guess for a character in the empty context.
UNIFORM = 1 / 128
#: Cells of the histogram that the threshold is read from, over differences from -4 to 4 a character.
CELLS = 400

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path as written, the host with A-Z lower-cased; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return (F.coalesce(F.translate(host, _UPPER, _UPPER.lower()), F.lit("")), F.coalesce(path, F.lit("")))


def _rule_of(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _windows(urls: DataFrame) -> DataFrame:
    """A row for each character of ``url``, as ``s`` with the ``ORDER - 1`` characters before it."""
    padded = F.concat(F.lit("\x02" * (ORDER - 1)), F.col("url"))
    return (urls.where("length(url) > 0")
            .withColumn("i", F.explode(F.sequence(F.lit(1), F.length("url"))))
            .withColumn("s", F.substring(padded, F.col("i"), F.lit(ORDER))).drop("i", "url"))


def _parts() -> dict[str, Column]:
    """Of each length: the sequence with its last character, and the context before that."""
    return {f"{kind}{n}": F.substring("s", ORDER - n + 1, n - (kind == "context"))
            for n in range(2, ORDER + 1) for kind in ("next", "context")}


def count_sequences(decided: DataFrame) -> DataFrame:
    """Occurrences by ``part`` and ``sequence`` in accepted and blocked URLs, from rows of ``url`` and ``verdict``."""
    good = (F.col("verdict") == "allow").cast("int")
    whole = _windows(decided.select("url", good.alias("good"))).groupBy("s").agg(
        F.sum("good").cast("double").alias("allow"), F.sum(1 - F.col("good")).cast("double").alias("block"))
    parts = F.array(*[F.struct(F.lit(name).alias("part"), part.alias("sequence")) for name, part in _parts().items()])
    return (whole.select("allow", "block", F.explode(parts).alias("p")).groupBy("p.part", "p.sequence")
            .agg(F.sum("allow").alias("allow"), F.sum("block").alias("block")))


def judge_sequences(sequences: DataFrame, counts: DataFrame) -> DataFrame:
    """``s`` and ``difference``, the log-likelihood difference of its last character."""
    counts = broadcast_if_small(counts)
    for name, part in _parts().items():
        table = counts.where(F.col("part") == name).select(
            F.col("sequence").alias(f"at_{name}"), F.col("allow").alias(f"allow_{name}"), F.col("block").alias(f"block_{name}"))
        sequences = sequences.withColumn(f"at_{name}", part).join(table, f"at_{name}", "left")

    def log_likelihood(kind: str) -> Column:
        guess = F.lit(UNIFORM)
        for n in range(2, ORDER + 1):
            seen, context = (F.coalesce(F.col(f"{kind}_{part}{n}"), F.lit(0.0)) for part in ("next", "context"))
            guess = (seen + SMOOTHING * guess) / (context + SMOOTHING)
        return F.log(guess)

    return sequences.select("s", (log_likelihood("allow") - log_likelihood("block")).alias("difference"))


def score_urls(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``key``, the hash of a URL, and ``score``, the mean log-likelihood difference a character."""
    rows = _windows(urls.select("url", F.xxhash64("url").alias("key")).distinct())
    judged = judge_sequences(rows.select("s").distinct(), counts).checkpoint()
    return rows.join(broadcast_if_small(judged), "s").groupBy("key").agg(F.avg("difference").alias("score"))


def calibrate(scored: DataFrame) -> float:
    """The score that splits decided URLs best: smallest sum of the error shares of both classes.

    Reads a histogram of a fixed number of cells, and splits in the middle of a gap between scores.
    0 if either class is missing.
    """
    cell = F.least(F.greatest(F.floor(F.col("score") * (CELLS / 8) + CELLS / 2), F.lit(0)), F.lit(CELLS - 1))
    good = (F.col("verdict") == "allow").cast("int")
    cells = scored.groupBy(cell.alias("cell")).agg(F.sum(good).alias("allow"), F.sum(1 - good).alias("block"))
    whole, below = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing), Window.orderBy("cell")
    below = below.rowsBetween(Window.unboundedPreceding, -1)
    lost = F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.sum("allow").over(whole)
    passed = 1 - F.coalesce(F.sum("block").over(below), F.lit(0)) / F.sum("block").over(whole)
    before = F.coalesce(F.lag("cell").over(Window.orderBy("cell")), F.col("cell"))
    best = (cells.withColumn("error", F.round(lost + passed, 9)).withColumn("cell", (F.col("cell") + before) / 2).where("error IS NOT NULL")
            .orderBy("error", F.abs(F.col("cell") - CELLS / 2), "cell").first())
    return (best["cell"] - CELLS / 2) * 8 / CELLS if best else 0.0


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id",
                url_col: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``id_col``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    ``rules`` are pairs of a verdict, ``allow`` or ``block``, and a host with a path, such as
    ``("block", "example.org/es/")``.  A rule fits its host and all subdomains when the URL's path
    starts with the rule's path; of several, the longest decides.  ``score`` is positive where the
    accepted URLs' model explains the URL better; it is null for null and empty URLs, which are
    judged as a difference of 0.  Repeated rows stay repeated; other columns are ignored.
    """
    work_dir(pages.sparkSession)
    host, path = split_url(F.col("url"))
    judged = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select("id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = _rule_of(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict, "key": F.xxhash64("url")})
    urls = judged.select("url", "verdict", "key").distinct()
    counts = count_sequences(urls.where("verdict IS NOT NULL")).checkpoint()
    scores = score_urls(urls, counts).checkpoint()
    threshold = calibrate(urls.where("verdict IS NOT NULL").join(scores, "key"))
    by_model = F.when(F.coalesce("score", F.lit(0.0)) >= threshold, "allow").otherwise("block")
    return judged.join(scores, "key", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "score")
