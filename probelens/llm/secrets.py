"""Secret scans: find credentials in texts by patterns, with a trigram index to skip most texts.

Each rule's pattern is turned into a Boolean query of trigrams that a match must contain. An
inverted index over these trigrams lists the documents with each; combining the lists gives the
documents in which a rule can match, and only those are searched with its pattern. Rules
without such trigrams search every text. Postings are kept in blocks of documents, so that no
list grows with the corpus. Everything is made of built-in expressions.

Null and empty texts hold no secrets. Documents without a key are not in the index and are
searched with every rule. Rows that repeat a key are each searched if any of them is a candidate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from probelens.llm.trigrams import trigram_query
from probelens.session import maybe_broadcast, work_path


class Rule(NamedTuple):
    """Matches of ``pattern`` count if ``group`` of them has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = [
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("repository", "gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]
# Documents in one block of the index.
BLOCK_DOCS = 10_000


def trigram_index(docs: DataFrame, trigrams: list[str], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``block`` and ``postings``, a map from each trigram to the documents of the block that hold it."""
    blocks = max(1, -(-docs.count() // BLOCK_DOCS))
    lower = docs.where(docs[key].isNotNull()).select(docs[key].alias("key"), F.lower(docs[text].cast("string")).alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    held = lower.select("key", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"), F.explode(held).alias("trigram"))
    lists = held.groupBy("block", "trigram").agg(F.collect_set("key").alias("keys"))
    return lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("postings"))


def _matching(query: list[list[set[str]]], none: Column) -> Column:
    """The documents of a block that satisfy a trigram query."""

    def joined(how, parts: list[Column]) -> Column:
        first, *rest = parts
        for part in rest:
            first = how(first, part)
        return first

    def postings(trigram: str) -> Column:
        return F.coalesce(F.try_element_at("postings", F.lit(trigram)), none)

    return joined(
        F.array_intersect,
        [joined(F.array_union, [joined(F.array_intersect, [postings(t) for t in sorted(s)]) for s in sets]) for sets in query],
    )


def candidates(docs: DataFrame, rules: list[Rule], *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``candidate`` and ``kinds``: documents that can match, with the rules to search them with."""
    asked = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    index = trigram_index(docs, sorted({t for q in asked.values() for sets in q for s in sets for t in s}), key=key, text=text)
    none = F.array().cast(f"array<{docs.schema[key].dataType.simpleString()}>")
    found = [F.struct(F.lit(kind).alias("kind"), _matching(query, none).alias("keys")) for kind, query in asked.items()]
    found = index.select(F.explode(F.array(*found)).alias("found"))
    found = found.select("found.kind", F.explode("found.keys").alias("candidate"))
    return found.groupBy("candidate").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, order: int) -> Column:
    """Matches of one rule in ``text``: start and end in characters, the end excluded."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split("text", rule.pattern, -1), F.length)
    matches = F.transform(
        F.regexp_extract_all("text", pattern, F.lit(0)),
        lambda m: F.struct(
            F.length(m).alias("size"),
            (F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least).alias("counts"),
        ),
    )
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(seen: Column, pair: Column) -> Column:
        start = seen["upto"] + pair["gap"]
        end = start + pair["m"]["size"]
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(pair["m"]["counts"], F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"])
        return F.struct(end.alias("upto"), spans.alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(matches)).alias("gap"), matches.alias("m"))
    start = F.struct(F.lit(0).alias("upto"), empty.alias("spans"))
    return F.when(F.regexp_like("text", pattern), F.aggregate(pairs, start, add, lambda x: x["spans"])).otherwise(empty)


def _searched(docs: DataFrame, rules: list[Rule], key: str, text: str) -> DataFrame:
    """Columns ``own`` (all of ``docs`` but its text), ``text`` and ``spans``."""
    path = work_path(docs.sparkSession, "secret_candidates")
    candidates(docs, rules, key=key, text=text).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    own = F.struct(*[docs[c] for c in docs.columns if c != text]).alias("own")
    rows = docs.select(own, docs[text].cast("string").alias("text")).join(
        maybe_broadcast(found), F.col(f"own.`{key}`") == F.col("candidate"), "left"
    )
    spans = []
    for order, rule in enumerate(rules):
        search = F.lit(True)
        if trigram_query(rule.pattern):
            search = F.col(f"own.`{key}`").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
        spans.append(F.when(search, _spans(rule, order)))
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return rows.select("own", "text", F.coalesce(spans, F.array()).alias("spans"))


def find_secrets(
    docs: DataFrame, rules: list[Rule] = RULES, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``spans``: start, end (excluded, in characters) and kind of each secret, in text order."""
    rows = _searched(docs.select(key, text), rules, key, text)
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return rows.select(F.col(f"own.`{key}`").alias(key), spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, rules: list[Rule] = RULES, *, key: str = "doc_id", text: str = "text", mask: str = "[SECRET]"
) -> DataFrame:
    """The documents with every secret replaced by ``mask``; other texts and columns stay unchanged."""
    rows = _searched(docs, rules, key, text)

    def cut(seen: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), seen["upto"] + 1, span["start"] - seen["upto"])
        new = F.when(span["start"] >= seen["upto"], F.concat(seen["text"], before, F.lit(mask))).otherwise(seen["text"])
        return F.struct(F.greatest(seen["upto"], span["end"]).alias("upto"), new.alias("text"))

    clean = F.aggregate(
        "spans", F.struct(F.lit(0).alias("upto"), F.lit("").alias("text")), cut,
        lambda x: F.concat(x["text"], F.substring(F.col("text"), x["upto"] + 1, F.length("text"))),
    )
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("text"))
    return rows.select(*[clean.alias(c) if c == text else F.col(f"own.`{c}`").alias(c) for c in docs.columns])
