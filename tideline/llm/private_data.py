"""Find personal data and secrets in texts with weak supervision.

Strict patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; these are always reported. Looser patterns find other account numbers
and secrets. Four labelers vote on every candidate: its format, a gazetteer,
the words before it, and how varied its characters are. Expectation
maximisation estimates from all candidates how reliable each labeler is for
each kind, without any labelled data. A logistic classifier of the votes and
the length is then trained on these estimates and decides on the looser
candidates.

All work on texts is done by SQL expressions. The driver gets only counts of
vote patterns, whose number is fixed.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.buffers import read_table
from tideline.session import materialize

# Repeated groups are possessive, which Java matches without recursion. An e-mail address or number
# starts where its run of characters starts, or right after the match before it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Unbroken numbers, numbers in three or more groups with hyphens, social security numbers with spaces, IBANs in groups.
    "account": r"(?:\G|(?<![0-9A-Za-z]))(?<![+-]|\+[0-9]{1,3}\x20)(?:[0-9]{9,}+"
    r"|(?![0-9]{3}-[0-9]{3}-[0-9]{4}(?![0-9-]))(?=(?:-?[0-9]){9})[0-9]{2,6}(?:-[0-9]{2,6}){2,12}+(?!-)|[0-9]{3}\x20[0-9]{2}\x20[0-9]{4}"
    r"|[A-Z]{2}[0-9]{2}(?:[\x20-][0-9A-Z]{4}){2,7}+(?:[\x20-][0-9A-Z]{1,3})?+)(?![0-9A-Za-z])",
    "secret": r"(?:\G|(?<![A-Za-z0-9_-]))(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+(?![A-Za-z0-9_-])",
    # Phone numbers without a country code: an area code in brackets or with a leading 0, or groups of 3, 3 and 4 digits.
    "national_phone": r"(?<![0-9A-Za-z+.,/-]|\+[0-9]{1,3}\x20)(?:\([0-9]{2,5}\)[\x20-]?|0[0-9]{1,4}[\x20/-]|[0-9]{3}[\x20.-](?=[0-9]{3}[\x20.-][0-9]{4}(?![0-9])))"
    r"[0-9]{2,8}+(?:[\x20.-][0-9]{2,8}){0,4}+(?![0-9A-Za-z])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = tuple(PATTERNS)
LABELERS = ("format", "gazetteer", "context", "variety")
CONTEXT_CHARACTERS = 40
#: Characters of the blocks from which long texts are put together again.
BLOCK = 1024

#: Common top-level domains of e-mail addresses.
DOMAINS = "com org net edu gov info io de fr es uk eu us ca ch at it nl".split()
#: Beginnings of secrets that well-known services issue.
SECRET_PREFIXES = "AKIA ASIA ghp_ gho_ github_pat_ glpat- xoxb- xoxp- sk_live_ sk- AIza ya29".split()
#: Words that announce each kind, and words that announce harmless numbers.
CUES = {
    "email": "mail|contact|write|schreib|courriel|correo",
    "ip": r"\bip\b|host|server|address|adresse|client",
    "card": "card|visa|master|karte|carte|tarjeta|payment",
    "phone": "phone|call|tel|mobile|fax|anruf|appel|llam",
    "account": "account|iban|konto|compte|cuenta|customer|passport|ssn|tax",
    "secret": "token|key|secret|passw|auth|bearer|credential",
}
CUES["national_phone"] = CUES["phone"]
HARMLESS = r"version|isbn|issn|page|section|commit|checksum|order|\bno\b"


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _strict(kind: str, found: Column) -> Column:
    """Whether a match of a base kind passes its check; for other kinds, whether its format is usual."""
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: (F.length(F.ltrim(x, F.lit("0"))) <= 3) & (F.right(x, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.length(_digits(found)).between(13, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "national_phone":
        return F.length(_digits(found)).between(7, 12)
    if kind == "account":
        return F.length(found).between(10, 18) | found.rlike(r"[\x20-]")
    if kind == "secret":
        return found.rlike("^(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$|^[A-Za-z0-9_-]{20,}$") & found.rlike("[0-9].*[A-Za-z].*[0-9]")
    return F.lit(True)


def _listed(kind: str, found: Column) -> Column:
    """The gazetteer's vote."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    if kind == "email":
        return vote(F.lower(F.substring_index(found, ".", -1)).isin(DOMAINS), found.rlike(r"(?i)@(example|test|invalid|localhost)\."))
    if kind == "ip":
        return vote(~found.rlike(r"^(0|10|127|192\.168|169\.254|2[2-5][0-9])\."), F.lit(True))
    if kind == "card":
        return vote(_digits(found).rlike("^[3-6]"), F.lit(True))
    if kind == "phone":
        return vote(found.rlike(r"^\+(1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"), F.lit(True))
    if kind == "secret":
        return vote(found.rlike("^(" + "|".join(SECRET_PREFIXES) + ")"), F.lit(False))
    return F.lit(0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item combined with all before it, in n log n steps: every pass reaches back twice as far as the one before."""
    reaches = F.array(*(F.lit(1 << k) for k in range(31)))
    reach = lambda done, back: F.transform(done, lambda x, i: F.when(i < back, x).otherwise(combine(F.get(done, i - back), x)))
    return _let(items, lambda bound: F.aggregate(F.filter(reaches, lambda back: back < F.size(bound)), bound, reach))


def _matches(text: Column, kind: str) -> Column:
    """All matches of one kind with their votes, in order of their place."""
    pattern = PATTERNS[kind]
    # The text between matches gives their places, and the words before each.
    size = lambda gap, found: F.length(gap) + F.coalesce(F.length(found), F.lit(0))
    item = lambda end, before, found: F.struct(end.alias("end"), before.alias("before"), found.alias("found"))
    placed = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, found: item(size(gap, found), F.right(gap, F.lit(CONTEXT_CHARACTERS)), found))
    spans = _running(F.filter(placed, lambda x: x["found"].isNotNull()), lambda x, y: item(x["end"] + y["end"], y["before"], y["found"]))

    def vote(x: Column) -> Column:
        found, base = x["found"], kind in BASE_KINDS
        before = F.lower(x["before"])
        votes = [
            F.when(_strict(kind, found), 1).otherwise(-1),
            _listed(kind, found),
            F.when(before.rlike(CUES[kind]), 1).when(before.rlike(HARMLESS), -1).otherwise(0),
            F.when(F.size(F.array_distinct(F.split(found, ""))) >= 6, 1).otherwise(-1),
        ]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), (x["end"] - F.length(found)).alias("start"), x["end"].alias("end"),
            (_strict(kind, found) if base else F.lit(False)).alias("base"),
            *(v.cast("int").alias(name) for v, name in zip(votes, LABELERS)),
            F.least(F.floor(F.length(found) / 8), F.lit(8)).cast("int").alias("eighths"),
        )

    found = F.transform(spans, vote)
    # A number that fails a base check is left to the looser kinds.
    return F.filter(found, lambda x: x["base"]) if kind in BASE_KINDS else found


def candidates(text: Column) -> Column:
    """Every candidate span of a text with its votes, by kind and place; a null text has none."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    found = {kind: _matches(text, kind) for kind in KINDS}
    # Most texts have no "@" and no "+", which is quick to see.
    some = lambda mark, spans: F.when(F.contains(text, F.lit(mark)), spans).otherwise(F.array().cast(_SPANS))
    return F.concat(some("@", found["email"]), found["ip"], found["card"], some("+", found["phone"]), found["account"], found["secret"], found["national_phone"])


_SPANS = "array<struct<kind:int,start:int,end:int,base:boolean," + ",".join(f"{x}:int" for x in LABELERS) + ",eighths:int>>"


def estimate_reliability(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that candidates with each vote pattern are personal data.

    Expectation maximisation for each kind: labelers vote independently of each other given the
    truth, each with its own shares of -1, 0 and 1 for real and for false candidates.
    """
    truth = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    for kind in np.unique(kinds):
        at = kinds == kind
        v, n, p = votes[at] + 1, counts[at].astype(float), truth[at]
        for _ in range(rounds):
            log = np.zeros((2, len(n)))
            for side, weight in enumerate((n * (1 - p), n * p)):
                log[side] = np.log((weight.sum() + 1) / (n.sum() + 2))
                for labeler in range(votes.shape[1]):
                    share = np.bincount(v[:, labeler], weight, 3) + 0.5
                    # A vote for a candidate must not count against it.
                    log[side] += np.log(share / share.sum())[v[:, labeler]]
            p = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        truth[at] = p
    return truth


def _inputs(kinds, votes, eighths) -> np.ndarray:
    return np.column_stack([*(kinds == k for k in range(len(KINDS))), votes, eighths / 8]).astype(float)


def train_classifier(inputs: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Weights of a logistic classifier fitted to estimated truth by gradient descent."""
    weights, share = np.zeros(inputs.shape[1]), counts / max(counts.sum(), 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (share * (p - truth)) + 1e-4 * weights)
    return weights


def fit_span_classifier(spans: DataFrame) -> Callable[[Column], Column]:
    """Learn from a column ``spans`` of candidates which to accept; returns the test for one candidate."""
    names = ["kind", *LABELERS, "eighths"]
    patterns = spans.select(F.explode("spans").alias("s")).groupBy(*(F.col("s")[n].alias(n) for n in names)).count().collect()
    table = np.array(sorted(tuple(r) for r in patterns), np.int64).reshape(-1, len(names) + 1)
    kinds, votes, eighths, counts = table[:, 0], table[:, 1:-2], table[:, -2], table[:, -1]
    weights = train_classifier(_inputs(kinds, votes, eighths), estimate_reliability(kinds, votes, counts), counts)

    def accept(span: Column) -> Column:
        score = F.element_at(F.array(*(F.lit(float(w)) for w in weights[: len(KINDS)])), span["kind"] + 1)
        for name, weight in zip(LABELERS, weights[len(KINDS) :]):
            score = score + span[name] * float(weight)
        return span["base"] | (score + span["eighths"] * float(weights[-1] / 8) > 0)

    return accept


def find_private_data(docs: DataFrame) -> DataFrame:
    """doc_id and the accepted spans of every document.

    ``docs`` has doc_id and text (null: no spans); other columns are ignored. A span has kind (number
    in KINDS), start and end in characters, and base (found by a strict pattern). Spans of different
    kinds may overlap. Candidates are checkpointed, so texts are read once.
    """
    found = materialize(docs.select("doc_id", candidates(F.col("text")).alias("spans")))
    accept = fit_span_classifier(found)
    return found.select("doc_id", F.filter("spans", accept).alias("spans"))


def _replace(text: Column, spans: Column) -> Column:
    """``text`` with each of the spans, of which there is at least one, replaced by its kind."""
    marks = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    # By start, the longest first. ``end`` becomes the end of all spans so far, so an overlapped span starts before it.
    item = lambda start, end, kind: F.struct(start.alias("start"), end.alias("end"), kind.alias("kind"))
    ordered = F.array_sort(F.transform(spans, lambda x: item(x["start"], -x["end"], x["kind"])))
    reached = _running(F.transform(ordered, lambda x: item(x["start"], -x["end"], x["kind"])), lambda x, y: item(y["start"], F.greatest(x["end"], y["end"]), y["kind"]))

    def put_together(blocks: Column, reached: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first, last = (F.floor(x / BLOCK).cast("int") for x in (start, end))
            block = lambda i: F.coalesce(F.get(blocks, i), F.lit(""))
            several = F.concat(
                block(first).substr(start % BLOCK + 1, F.lit(BLOCK)), F.array_join(F.slice(blocks, first + 2, last - first - 1), ""), F.left(block(last), end % BLOCK)
            )
            return F.when(first == last, block(first).substr(start % BLOCK + 1, end - start)).otherwise(several)

        def part(x: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reached, i - 1)["end"], F.lit(0))
            return F.when(x["start"] >= before, F.concat(cut(before, x["start"]), F.get(marks, x["kind"]))).otherwise("")

        return F.concat(F.array_join(F.transform(reached, part), ""), cut(F.element_at(reached, -1)["end"], F.length(text)))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    return _let(blocks, lambda bound: _let(reached, lambda spans: put_together(bound, spans)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every accepted span of text replaced by its kind in brackets; all columns stay.

    Of overlapping spans, the first (then the longest) names the replacement, which covers them all.
    The documents are checkpointed with their candidates, so texts are searched once.
    """
    name = "_spans"
    while name in docs.columns:
        name += "_"
    found = materialize(docs.withColumn(name, candidates(F.col("text"))))
    accepted = found.withColumn(name, F.filter(name, fit_span_classifier(found.select(F.col(name).alias("spans")))))
    text = F.when(F.size(name) > 0, _replace(F.col("text"), F.col(name))).otherwise(F.col("text"))
    return accepted.withColumn("text", text).select(*docs.columns)


def private_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_private_data(read_table(spark, tables_dir, "documents"))
    names = F.array(*(F.lit(k) for k in KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda x: x["base"] & (x["kind"] == KINDS.index(kind)))).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["base"])
    return found.select("doc_id", *(count(k) for k in BASE_KINDS), F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
