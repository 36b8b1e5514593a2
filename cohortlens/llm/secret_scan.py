"""Secrets in text, found through a trigram index.

A Boolean trigram query is derived from each rule's regular expression: which
three-character sequences a text must hold for the expression to match at all.
An inverted index lists, for each trigram that some query asks for, the
documents that hold it; intersecting and uniting its postings gives each rule's
candidates, and only those are searched with the expression.  Rules without
mandatory trigrams are searched for in every text.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import text_of, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key: its first line, the headers of an encrypted one, and base64 text up to the last line.  Where that
#: line is missing, the key ends with its long lines and a shorter one.  Line ends may be escaped, as in JSON.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    r"(?:(?:\s|\\[nr]){0,9}(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]{1,200}){0,2}"
    r"(?:[A-Za-z0-9+/=\s\\]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
    r"|(?:\s{0,40}[A-Za-z0-9+/=\\]{20,}+)*+"
    r"(?:\s{0,40}[\r\n]\x20{0,40}[A-Za-z0-9+/]{1,76}={0,2}(?=\s*[\r\n]|\s*$))?)"
)

BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", PRIVATE_KEY),
)

#: Alternatives that a literal part of an expression may expand to.
MOST_ALTERNATIVES = 32

# A trigram query: all of its clauses must hold; a clause holds when one of its
# options does; an option is a set of trigrams that must all occur.
Query = list[list[frozenset[str]]]


def _texts(parsed) -> set[str] | None:
    """All texts that a parsed expression matches, or None if they are not few."""
    texts = {""}
    for op, value in parsed:
        if op is sre.LITERAL:
            options = {chr(value)}
        elif op is sre.IN and all(o is sre.LITERAL for o, _ in value):
            options = {chr(v) for _, v in value}
        elif op is sre.SUBPATTERN:
            options = _texts(value[-1])
        elif op is sre.BRANCH:
            branches = [_texts(branch) for branch in value[1]]
            options = None if None in branches else set().union(*branches)
        elif op is sre.MAX_REPEAT and value[1] == 1:
            options = _texts(value[2])
            options = options and options | ({""} if value[0] == 0 else set())
        else:
            options = None
        if options is None or len(texts) * len(options) > MOST_ALTERNATIVES:
            return None
        texts = {a + b for a, b in product(texts, options)}
    return texts


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every text matching ``pattern`` holds."""
    clauses, literal = [], {""}
    for item in [*sre_parser.parse(pattern), None]:
        texts = _texts([item]) if item else None
        if texts and len(literal) * len(texts) <= MOST_ALTERNATIVES:
            literal = {a + b for a, b in product(literal, texts)}
            continue
        if min(map(len, literal)) >= 3:
            lower = {text.lower() for text in literal}
            options = {frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in lower}
            # An option that asks for all that another asks for, and more, adds nothing.
            clauses.append(sorted((o for o in options if not any(other < o for other in options)), key=sorted))
        literal = texts or {""}
    return clauses


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index over ``trigrams``: a row (trigram, doc_id) for each that a text holds."""
    terms = F.array(*map(F.lit, trigrams))
    # The lambda binds the lower-cased text once for all trigrams.
    held = F.transform(F.array(F.lower("text")), lambda text: F.filter(terms, text.contains))[0]
    return docs.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """One row per document that some query admits: its id and the kinds of those rules."""
    spark = docs.sparkSession
    terms = [
        (kind, clause, option, trigram, len(wanted), len(query))
        for kind, query in queries.items()
        for clause, options in enumerate(query)
        for option, wanted in enumerate(options)
        for trigram in sorted(wanted)
    ]
    asked = spark.createDataFrame(
        terms, "kind string, clause int, option int, trigram string, wanted int, clauses int"
    )
    postings = trigram_postings(docs, sorted({t[3] for t in terms}))
    return (
        postings.join(F.broadcast(asked), "trigram")  # as many rows as the rules have trigrams
        .groupBy("doc_id", "kind", "clause", "option", "wanted", "clauses")
        .agg(F.size(F.collect_set("trigram")).alias("found"))
        .where("found = wanted")
        .groupBy("doc_id", "kind", "clauses")
        .agg(F.size(F.collect_set("clause")).alias("held"))
        .where("held = clauses")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _matches(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's valid matches in ``text``, from the matches and the texts between them."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    found = F.filter(found, lambda m: m["value"].isNotNull())  # the text after the last match has none
    span = "struct<start: bigint, place: int, end: bigint, kind: string, value: string, valid: boolean>"

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.char_length(m["before"])
        end = start + F.char_length(m["value"])
        valid = F.char_length(m["part"]) >= rule.least
        row = F.struct(start, F.lit(order), end, F.lit(rule.kind), m["value"], valid).cast(span)
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(row)).alias("spans"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    spans = F.aggregate(found, start, add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), F.filter(spans, lambda s: s["valid"])).otherwise(start["spans"])


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, value).

    Spans come by start, then in the order of ``rules``; positions count code
    points, the end is exclusive.  Matches of a rule are leftmost and do not
    overlap; a match with too short a value is dropped with the text it covers.
    NULL and empty texts have no spans; repeated rows and rows without an id
    each give a row; other columns of ``docs`` are not read.
    """
    source = docs.select(docs[id_col].alias("doc_id"), text_of(text_col).alias("text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    rows = source
    if queries:
        # Written first, so that Spark knows how few they are and leaves the texts where they lie.
        admitted = written(candidates(source, queries), "secret-candidates").withColumnRenamed("doc_id", "_id")
        rows = source.join(admitted, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    spans = []
    for order, rule in enumerate(rules):
        found = _matches(F.col("text"), rule, order)
        if rule.kind in queries:
            found = F.when(F.array_contains("kinds", rule.kind), found)
            found = F.coalesce(found, F.filter(F.array(), lambda s: F.lit(False)))
        spans.append(found)
    ordered = F.array_sort(F.concat(*spans))
    return rows.select(
        "doc_id",
        F.transform(ordered, lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"])).alias("spans"),
    )
