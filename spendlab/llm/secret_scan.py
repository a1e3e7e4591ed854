"""Find credentials in texts by way of a trigram index."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlab.llm.trigrams import trigram_query
from spendlab.operators.ordering import materialize

#: The list of candidates is sent to every task if it is no longer than this.
BROADCAST_CANDIDATES = 200_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what its text looks like, and how long ``group`` must be at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials assigned to a telling name, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Published formats of private keys and of tokens that services issue.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_postings(docs: DataFrame, id_col: str, text_col: str, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: (trigram, id) for each of ``trigrams`` in each text, case ignored."""
    lowered = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("text"))
    present = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select(F.explode(present).alias("trigram"), "id")


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(id, rules): the rules, as bits by position, whose trigram queries a document fulfils.

    Postings meet the queries' trigrams; a document fulfils an alternative if
    it is in all its postings, a clause with any alternative, and a rule with
    all clauses. Sums start where the postings are read, so a document costs
    one row per clause alternative, not one per posting.
    """
    wanted = [
        (1 << r, c, a, t, len(option), len(query))
        for r, query in enumerate(trigram_query(rule.pattern) for rule in rules)
        for c, clause in enumerate(query)
        for a, option in enumerate(clause)
        for t in option
    ]
    # As long as the rules' patterns, whatever the corpus.
    queries = postings.sparkSession.createDataFrame(
        wanted, "rule bigint, clause int, alternative int, trigram string, n_trigrams int, n_clauses int"
    )
    met = postings.distinct().join(F.broadcast(queries), "trigram")
    whole = (
        met.groupBy("id", "rule", "n_clauses", "clause", "alternative", "n_trigrams")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n = n_trigrams")
    )
    fulfilled = (
        whole.groupBy("id", "rule", "n_clauses").agg(F.count_distinct("clause").alias("n")).where("n = n_clauses")
    )
    return fulfilled.groupBy("id").agg(F.bit_or("rule").alias("rules"))


def _matches(text: Column, rule: Rule) -> Column:
    """Spans of a rule's leftmost non-overlapping matches, too short ones dropped after matching.

    The texts between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("length"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length).alias("measured"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.coalesce(step["length"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.coalesce(step["measured"] >= rule.least, F.lit(False))
        spans = F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(steps, start, add, lambda state: state["spans"])


def _numbered(spans: Column, rule: int) -> Column:
    number = F.lit(rule).alias("rule")
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end")))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES
) -> DataFrame:
    """(id, spans) for every row: spans (start, rule, end) in code points, end exclusive, in order.

    ``rule`` is the position in ``rules``. Rules with mandatory trigrams are
    verified only in the documents that the index yields; the others search
    every text. NULL and empty texts have no spans. Rows that share an id are
    candidates together and verified each on its own text.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = sorted({t for query in queries for clause in query for option in clause for t in option})
    found = materialize(candidates(trigram_postings(docs, id_col, text_col, trigrams), rules))
    if found.count() <= BROADCAST_CANDIDATES:
        found = F.broadcast(found)
    rows = docs.select(docs[id_col].alias("_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    joined = rows.join(found, F.col("_id").eqNullSafe(F.col("id")), "left")
    text, none = F.col("text"), F.array().cast("array<struct<start:int,rule:int,end:int>>")
    spans = []
    for i, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        possible = F.coalesce(F.col("rules").bitwiseAND(F.lit(1 << i)) != 0, F.lit(False)) if query else F.lit(True)
        spans.append(F.when(possible & text.rlike(rule.pattern), _numbered(_matches(text, rule), i)).otherwise(none))
    return joined.select(F.col("_id").alias(id_col), F.array_sort(F.concat(*spans)).alias("spans"))


def count_of(spans: Column, rule: int) -> Column:
    """Number of spans that the rule at position ``rule`` found."""
    return F.size(F.filter(spans, lambda s: s["rule"] == rule)).cast("bigint")


def span_text(spans: Column, rules: Sequence[Rule]) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rule"]), s["start"], s["end"])), ",")
