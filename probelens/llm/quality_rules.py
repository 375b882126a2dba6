"""Host-level quality rules: a document stays if it passes the rules and its host mostly does.

Each document is measured by built-in expressions. Rule failures are then counted by host, and
each host's failure rate is drawn towards the rate of all hosts by a beta prior fitted to them,
so a host with few documents is not judged by one or two. A host whose rate is still above
``max_rate`` for any rule is rejected with all its documents. Measures are stored once in the
shared folder, so texts are read and measured a single time.

Null and empty texts have no words and fail ``min_words``. A document without a host is judged
on its own. Repeated rows count each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probelens.session import maybe_broadcast, work_path

_SPACE = r"[ \t\n\x0B\f\r]+"
_WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


# Positions of windows that occur more than once, from (hash, position) pairs in order.
_REPEATS = """array_sort(transform(filter(
    transform(ordered, (pair, k) -> struct(pair.at as at,
        coalesce(get(ordered, k - 1).hash = pair.hash, false)
        or coalesce(get(ordered, k + 1).hash = pair.hash, false) as again)),
    x -> x.again), x -> x.at))"""


def measure(docs: DataFrame, *, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` and the document's measures, all by built-in expressions.

    n_words and word_chars count words between white space and their characters; n_symbols the
    characters ``#*$%&|<>``; n_dup_lines lines with a word that equal an earlier line;
    n_repeat_words the words in five-word windows that occur again in the text.
    """
    steps = docs.select(*keys, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    steps = steps.withColumn("words", F.expr(f"filter(split(text, r'{_SPACE}'), word -> word != '')"))
    steps = steps.withColumn("lines", F.expr(r"filter(split(text, '\n'), line -> line rlike r'[^ \t\x0B\f\r]')"))
    steps = steps.select(
        *keys,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", _SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    own = ", ".join(f"hashes[i + {k}]" for k in range(_WINDOW))
    steps = steps.withColumn(
        "windows",
        F.expr(f"if(n_words < {_WINDOW}, array(), transform(sequence(0, size(hashes) - {_WINDOW}), i -> xxhash64({own})))"),
    )
    # Only texts with a repeated window have their windows put in order.
    steps = steps.withColumn(
        "ordered",
        F.expr(
            "if(size(array_distinct(windows)) = size(windows), null,"
            " sort_array(transform(windows, (hash, at) -> struct(hash, at))))"
        ),
    )
    steps = steps.withColumn("repeats", F.expr(_REPEATS))
    covered = f"""aggregate(repeats, struct(0L as words, 0 as upto), (seen, at) ->
        struct(seen.words + at + {_WINDOW} - greatest(seen.upto, at) as words, at + {_WINDOW} as upto)).words"""
    return steps.select(*keys, *MEASURES[:-1], F.coalesce(F.expr(covered), F.lit(0)).alias("n_repeat_words"))


def judge_by_host(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text", host: str = "source",
    min_words: int = 10, max_repeat_percent: int = 20, max_rate: float = 0.5,
) -> DataFrame:
    """``key``, the measures, ``failed`` (the document's own rules) and ``kept`` (also its host's)."""
    path = work_path(docs.sparkSession, "quality_rules")
    rules = {
        "too_short": F.col("n_words") < min_words,
        "repetitive": 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"),
    }
    named = docs.select(docs[key].alias("key"), docs[host].cast("string").alias("host"), docs[text].alias("text"))
    measure(named, keys=["key", "host"]).withColumns(rules).write.parquet(path)
    judged = docs.sparkSession.read.parquet(path)

    counts = [F.sum(F.col(rule).cast("long")).alias(rule) for rule in rules]
    hosts = judged.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *counts)
    moments = {"mean": F.avg, "var": F.var_pop}
    prior = hosts.agg(*[f(F.col(rule) / F.col("n")).alias(f"{name}_{rule}") for rule in rules for name, f in moments.items()])
    prior = prior.first()
    rejected = F.lit(False)
    for rule in rules:
        failures, documents = beta_prior(prior[f"mean_{rule}"], prior[f"var_{rule}"])
        rejected = rejected | ((F.col(rule) + failures) / (F.col("n") + documents) > max_rate)
    bad = hosts.where(rejected).select(F.col("host"), F.lit(True).alias("bad_host"))
    failed = F.col("too_short") | F.col("repetitive")
    return judged.join(maybe_broadcast(bad), "host", "left").select(
        F.col("key").alias(key), *MEASURES, failed.alias("failed"), (~failed & F.col("bad_host").isNull()).alias("kept")
    )


def beta_prior(mean: float | None, variance: float | None) -> tuple[float, float]:
    """Failures and documents that the prior adds to each host, from the hosts' rates by moments.

    Hosts that differ little give a strong prior, at most 1000 documents; without any host or
    any failure there is nothing to draw towards.
    """
    if not mean or mean >= 1:
        return mean or 0.0, 1.0
    strength = min(1000.0, max(1.0, mean * (1 - mean) / variance - 1)) if variance else 1000.0
    return mean * strength, strength
