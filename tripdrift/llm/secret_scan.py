"""Scan for credentials through a trigram index.

Each rule's pattern has parts that every match must contain.  They are read off
the pattern, and their trigrams form a Boolean query: one of several clauses,
each a set of trigrams that must all be there.  The index lists, for every trigram that any query asks for, the
documents that hold it; intersecting these postings leaves few candidates, and
only they are searched with the pattern.  A rule whose pattern guarantees no
trigram is run over all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdrift.llm.graphs import sent_if_small
from tripdrift.tables import read_table

MOST_TEXTS = 64  # alternatives that one part of a pattern may stand for in a trigram query
REPEATS = (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT)


def texts_of(items: list) -> set[str] | None:
    """All texts that these items of a parsed pattern match, or None if they are many."""
    texts = {""}
    for kind, value in items:
        if kind is kinds.LITERAL:
            own = {chr(value)}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            own = {chr(c) for _, c in value}
        elif kind is kinds.SUBPATTERN:
            own = texts_of(value[-1])
        elif kind is kinds.BRANCH:
            each = [texts_of(branch) for branch in value[1]]
            own = None if None in each else set().union(*each)
        elif kind in REPEATS and value[1] == 1:
            own = texts_of(value[2])
            own = own and own | ({""} if value[0] == 0 else set())
        else:
            own = None
        if own is None or len(texts) * len(own) > MOST_TEXTS:
            return None
        texts = {a + b for a in texts for b in own}
    return texts


def required_texts(items: list) -> list[set[str]]:
    """Sets of texts; whatever these items match contains one text of every set."""
    found, run = [], []
    for item in items:
        if texts_of([*run, item]) is not None:
            run.append(item)
            continue
        found.append(texts_of(run))
        run = [item] if texts_of([item]) is not None else []
        kind, value = item
        if not run and (kind is kinds.SUBPATTERN or kind in REPEATS and value[0] > 0):
            found += required_texts(value[-1])
    return [*found, texts_of(run)]


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0

    def clauses(self) -> list[set[str]]:
        """The trigram query: a lower-cased match holds all trigrams of at least one clause.

        Empty if matches need not have any trigram, or if the pattern uses
        syntax that only Java knows.
        """
        try:
            needed = required_texts(list(parser.parse(self.pattern)))
        except re.error:
            return []
        telling = [texts for texts in needed if min(map(len, texts)) >= 3]
        found = {frozenset().union(*({t[i : i + 3] for i in range(len(t) - 2)} for t in choice))
                 for choice in product(*[{x.lower() for x in texts} for texts in telling])}
        return sorted((set(c) for c in found if c and not any(other < c for other in found)), key=sorted)


RULES = (
    Rule("assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("bearer", "(?i:bearer) [A-Za-z0-9._~+/-]{20,}=*"),
    Rule("jwt", "eyJ[A-Za-z0-9_-]{10,}\\.eyJ[A-Za-z0-9_-]{10,}\\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", "[a-z][a-z0-9+.-]{1,20}://[^\\s:/@]*+:[^\\s:/@]{3,}+@"),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_index(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: a row ``trigram``, ``doc_id`` for each asked trigram that a lower-cased text holds."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select("doc_id", F.explode(held).alias("trigram"))


def candidates(documents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each document, the ``kinds`` of rules whose trigram query it satisfies."""
    queries = [(rule.kind, n, t, len(clause)) for rule in rules
               for n, clause in enumerate(rule.clauses()) for t in sorted(clause)]
    wanted = documents.sparkSession.createDataFrame(queries, "kind string, clause int, trigram string, needed int")
    postings = trigram_index(documents, sorted({t for _, _, t, _ in queries}))
    return (postings.join(F.broadcast(wanted), "trigram")  # as long as the rules are
            .groupBy("doc_id", "kind", "clause", "needed").agg(F.count_distinct("trigram").alias("held"))
            .where("held = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def spans(rule: Rule) -> F.Column:
    """Leftmost matches of a rule in ``text`` as kind, start and end (code points, end exclusive).

    Splitting the text at the matches gives the stretches before each, whose
    lengths add up to the places.
    """
    def lengths(texts: F.Column) -> F.Column:
        return F.transform(texts, F.length)

    def matches(group: int) -> F.Column:
        return lengths(F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(group)))

    def placed(done: F.Column, match: F.Column) -> F.Column:
        start = done["next"] + match["before"]
        end = start + match["length"]
        return F.struct(end.alias("next"), F.concat(done["found"], F.array(F.struct(
            F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end"),
            match["size"].alias("size")))).alias("found"))

    sized = F.arrays_zip(matches(0).alias("length"), matches(rule.group).alias("size"),
                         lengths(F.split("text", rule.pattern)).alias("before"))
    found = F.aggregate(F.filter(sized, lambda x: x["length"].isNotNull()),  # the last stretch has no match after it
                        F.struct(F.lit(0).alias("next"), no_spans().alias("found")), placed, lambda x: x["found"])
    return F.filter(found, lambda x: x["size"] >= rule.least)


def no_spans() -> F.Column:
    return F.expr("CAST(array() AS array<struct<kind: string, start: int, end: int, size: int>>)")


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Credentials in every whole text: ``doc_id`` and an array ``found`` of kind, start and end, in order.

    A null text counts as empty; every row of the documents gives one row,
    repeated and null ids included, and an empty table none.  Other columns are
    ignored.  The ids of candidates are sent to the texts unless they are very many.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    chosen = candidates(documents, rules).checkpoint()
    searched = documents.join(
        sent_if_small(chosen.withColumnRenamed("doc_id", "_id")), F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    each = [F.when(F.array_contains("kinds", rule.kind), spans(rule)).otherwise(no_spans()) if rule.clauses() else spans(rule)
            for rule in rules]
    order = F.create_map(*[F.lit(x) for n, rule in enumerate(rules) for x in (rule.kind, n)])
    placed = F.array_sort(F.transform(F.flatten(F.array(*each)), lambda x: F.struct(
        x["start"].alias("start"), order[x["kind"]].alias("rank"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return searched.select("doc_id", placed.alias("found"))


def listed(found: F.Column) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def counted(kind: str) -> F.Column:
    """Number of spans of one kind."""
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of credentials in all documents."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    base = F.filter("found", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[counted(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
