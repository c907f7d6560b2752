"""Quality rules for documents, judged together with the host they come from.

Each document is measured and held against a few rules. Failures are counted by
host and rule. A host's failure rate is drawn to the rate of all hosts by a beta
prior fitted to the spread between hosts, so a host with few documents is judged
mostly by the others. A document is rejected when it breaks a rule itself, or when
its host breaks one more often than not.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendgraph.session import checkpoint_root

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
HOST_LIMIT = 0.5
STRONGEST_PRIOR = 1e6

RULES = {
    "base": f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "lines": "10 * n_dup_lines > 3 * n_lines",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is worked out once for the row, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found more than once."""
    def covered(windows: Column) -> Column:
        places = F.transform(
            F.filter(windows, lambda w, i: (F.get(windows, i - 1)["hash"] == w["hash"])
                     | F.coalesce(F.get(windows, i + 1)["hash"] == w["hash"], F.lit(False))),
            lambda w: w["place"])
        return F.aggregate(F.sort_array(places), F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
                           lambda seen, place: F.struct(
                               (seen["words"] + place + WINDOW - F.greatest(seen["end"], place)).alias("words"),
                               (place + WINDOW).alias("end")),
                           lambda seen: seen["words"])

    def among(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        return (F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(_let(F.sort_array(placed), covered)))

    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    return (F.when(F.size(words) <= WINDOW, 0)
            .otherwise(_let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), among))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every whole text; a null text has no words and no lines.

    n_words; word_chars (code points in words); n_symbols; n_lines (lines with a word); n_dup_lines (those
    equal to an earlier line); n_repeat_words (words in eight-word windows that occur more than once).
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("__words", F.array_remove(F.split(whole, BLANKS), ""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return split.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.char_length(F.array_join("__words", "")).cast("long"),
        "n_symbols": (F.char_length(whole) - F.char_length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "__lines": _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
        "n_repeat_words": _repeated_words(F.col("__words")).cast("long"),
    }).withColumns({
        "n_lines": F.col("__lines.all").cast("long"),
        "n_dup_lines": (F.col("__lines.all") - F.col("__lines.distinct")).cast("long"),
    }).drop("__words", "__lines")


def host_rates(measured: DataFrame, host: str) -> DataFrame:
    """The shrunken failure rate of every host for every rule: host, and a rate_ column for each rule."""
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in RULES.items()))
    means = measured.agg(*(F.avg(F.expr(rule).cast("int")).alias(name) for name, rule in RULES.items())).first()
    spread = hosts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("hosts"), *(
        F.sum(F.col("n") * F.pow(F.col(name) / F.col("n") - F.lit(means[name]), 2)).alias(name) for name in RULES)).first()
    rates = {}
    for name in RULES:
        mean = means[name] or 0.0
        chance = mean * (1 - mean)
        # what hosts differ by beyond the noise of counting
        between = ((spread[name] or 0.0) - chance * spread["hosts"]) / max(spread["n"] or 0, 1)
        weight = STRONGEST_PRIOR if between <= chance / STRONGEST_PRIOR else max(chance / between - 1, 1.0)
        rates[f"rate_{name}"] = (F.col(name) + weight * mean) / (F.col("n") + weight)
    return hosts.select("host", *(rate.alias(name) for name, rate in rates.items()))


def judge(docs: DataFrame, host: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Measures and verdict of every document: key, the columns of `measure`, host rates, base_failed, kept.

    Documents with a null host form one host. Repeated rows count as often as they occur.
    """
    checkpoint_root(docs.sparkSession)
    measured = (measure(docs.select(key, F.col(host).alias("__host"), F.col(text).alias("__text")), "__text")
                .drop("__text").checkpoint(eager=True))
    rates = host_rates(measured, "__host")
    clean = F.lit(True)
    for name, rule in RULES.items():
        clean = clean & ~F.expr(rule) & (F.col(f"rate_{name}") <= HOST_LIMIT)
    return (measured.join(rates, F.col("__host").eqNullSafe(F.col("host")))
            .withColumn("base_failed", F.expr(RULES["base"])).withColumn("kept", clean).drop("__host", "host"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules over all documents, with their source as host."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet"), "source")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "n_lines", *(f"rate_{name}" for name in RULES))
