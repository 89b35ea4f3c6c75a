"""Finds personal data in texts: fixed forms, and secrets recognised by weak supervision.

Email addresses, IP addresses, card and telephone numbers have fixed forms and are always reported.
Secrets such as passwords and access tokens have none.  Any long token with a digit is a candidate.
Labelers vote on it: a pattern of random-looking strings, a gazetteer of names that secrets are
stored under, and the context right before it.  No labeler is right every time and nobody has
labelled the texts, so expectation-maximisation estimates from their agreement how reliable each one is.
The resulting probabilities train a classifier of the candidate's features, which decides.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefit.llm.expressions import let, located, running

KINDS = ("email", "ip", "card", "phone", "secret")

# Lookbehinds keep a search from starting again inside a run that has already failed; possessive
# quantifiers change no match, as what follows them can't match what they take.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CARD = r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
CANDIDATE = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"

#: Names under which secrets are stored.
SECRET_NAMES = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "access_key", "private_key",
                "credential", "auth")

#: Votes of the labelers (1: a secret) and further features of a candidate, from ``value`` and ``before``.
LABELERS = {
    "pattern": lambda s: s["value"].rlike(r"^(?=.*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z])[A-Za-z0-9+/_-]{16,}$"),
    "gazetteer": lambda s: F.lower(s["before"]).rlike("(" + "|".join(SECRET_NAMES) + r")\W{0,4}$"),
    "context": lambda s: s["before"].rlike(r"""[=:]\s?["']?$"""),
}
FEATURES = LABELERS | {"long": lambda s: F.length(s["value"]) >= 32,
                       "hexadecimal": lambda s: s["value"].rlike("^[0-9a-fA-F]+$"),
                       "quoted": lambda s: s["before"].rlike(r"""["']$""")}


def _luhn(value: Column) -> Column:
    """Whether the digits of a card number pass the Luhn check."""
    digits = F.reverse(F.filter(F.split(value, ""), lambda c: c.rlike("[0-9]")))
    weighed = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda n, d: n + d) % 10 == 0


def _phone_digits(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]", "")).between(9, 15)


def fixed_spans(text: Column) -> Column:
    """Spans (``start``, ``kind`` as its place in KINDS, ``end``) of the kinds with a fixed form, in order."""
    kinds = ((EMAIL, "@", lambda v: F.lit(True)), (IP, ".", lambda v: v.rlike(IP_PARTS)), (CARD, None, _luhn),
             (PHONE, "+", _phone_digits))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def spans(kind: int, pattern: str, sign: str | None, valid: Callable[[Column], Column]) -> Column:
        found = F.transform(F.filter(located(text, pattern), lambda s: valid(s["value"])), lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))
        return F.when(F.contains(text, F.lit(sign)), found).otherwise(none) if sign else found
    found = [spans(kind, *form) for kind, form in enumerate(kinds)]
    return F.array_sort(F.concat(*found))


def candidate_spans(text: Column) -> Column:
    """Possible secrets: ``start``, ``end`` and ``pattern``, the features that hold as bits of an integer."""
    bits = lambda s: sum((F.when(test(s), 1 << i).otherwise(0) for i, test in enumerate(FEATURES.values())), F.lit(0))
    return F.transform(located(text, CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), bits(s).alias("pattern")))


def label_probabilities(counts: dict[int, int], steps: int = 100) -> dict[int, float]:
    """Probability of a secret for each pattern, by expectation-maximisation over the labelers' votes.

    Each labeler has a chance to vote for a secret and one to vote for anything else.  The first
    belief is the majority's, whatever share that makes secrets, and chances are estimated with a few
    imagined votes, so a labeler that always votes alike keeps a chance to err.
    """
    n = len(LABELERS)
    belief = {p: float(2 * (p & (1 << n) - 1).bit_count() > n) for p in counts}
    for _ in range(steps):
        yes = sum(counts[p] * belief[p] for p in counts)
        no = sum(counts.values()) - yes
        share = (yes + 1) / (yes + no + 2)
        hit = [(sum(counts[p] * belief[p] for p in counts if p >> i & 1) + 8) / (yes + 10) for i in range(n)]
        miss = [(sum(counts[p] * (1 - belief[p]) for p in counts if p >> i & 1) + 1) / (no + 10) for i in range(n)]
        for p in counts:
            odds = log(share / (1 - share)) + sum(log(hit[i] / miss[i]) if p >> i & 1 else log((1 - hit[i]) / (1 - miss[i]))
                                                  for i in range(n))
            belief[p] = 1 / (1 + exp(-max(-30.0, min(30.0, odds))))
    return belief


def train_classifier(counts: dict[int, int], belief: dict[int, float], steps: int = 200) -> list[float]:
    """Weights and offset of a logistic classifier of patterns, fitted to the estimated probabilities.

    The penalty on weights is that of a hundredth of a candidate, however many there are, and
    Newton's method runs until it settles, so a few secrets among millions of others still count.
    """
    n, penalty = len(FEATURES), 0.01
    x = np.array([[p >> i & 1 for i in range(n)] + [1] for p in counts], float).reshape(-1, n + 1)
    count, target = np.array(list(counts.values()), float), np.array([belief[p] for p in counts])

    def loss(w: np.ndarray) -> float:
        return count @ (np.logaddexp(0, x @ w) - target * (x @ w)) + penalty / 2 * w @ w
    weights = np.zeros(n + 1)
    for _ in range(steps):
        chance = np.exp(-np.logaddexp(0, -x @ weights))
        slope = x.T @ (count * (chance - target)) + penalty * weights
        move = np.linalg.solve((x.T * (count * chance * (1 - chance))) @ x + penalty * np.eye(n + 1), slope)
        while np.abs(move).max() > 1e-6 and loss(weights - move) > loss(weights):
            move /= 2
        weights = weights - move
        if np.abs(move).max() <= 1e-6:
            break
    return weights.tolist()


def secret_patterns(docs: DataFrame, text: str = "text") -> list[int]:
    """Patterns that the trained classifier takes for secrets.

    All texts are counted; what reaches the driver is one count per pattern, at most 2 ** len(FEATURES).
    """
    rows = (docs.select(F.explode(candidate_spans(F.col(text))["pattern"]).alias("pattern"))
            .groupBy("pattern").count().collect())
    counts = {pattern: count for pattern, count in rows}
    weights = train_classifier(counts, label_probabilities(counts))
    return [p for p in range(1 << len(FEATURES)) if sum(w for i, w in enumerate(weights[:-1]) if p >> i & 1) + weights[-1] > 0]


def find_personal_data(docs: DataFrame, text: str = "text", result: str = "spans") -> DataFrame:
    """``docs`` with ``result``: an array of (``start``, ``kind``, ``end``), ordered by start, then kind.

    Places count code points and ends are exclusive; ``kind`` is a place in KINDS.  A null text has
    no spans.  A column named like ``result`` is replaced.
    """
    secrets = secret_patterns(docs, text)
    full = F.coalesce(F.col(text), F.lit(""))
    more = F.transform(F.filter(candidate_spans(full), lambda s: s["pattern"].isin(secrets)), lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index("secret")).alias("kind"), s["end"].alias("end")))
    return docs.withColumn(result, F.array_sort(F.concat(fixed_spans(full), more)))


def _without(text: Column, spans: Column, page: int = 512) -> Column:
    """``text`` with each span replaced by its kind; of spans that overlap, the first names them all.

    Finding a place in a text means counting from its start, so the text is first cut into pages and
    each piece between spans is taken from the pages it touches.
    """
    def replace(pages: Column, found: Column) -> Column:
        piece = lambda start, end: F.substring(F.array_join(F.slice(
            pages, (start / page).cast("int") + 1, (end / page).cast("int") - (start / page).cast("int") + 1), ""),
            start % page + 1, end - start)
        after = running(F.transform(found, lambda s: s["end"]), F.greatest)
        heads = F.filter(F.zip_with(found, after, lambda s, at: F.struct(at.alias("at"), s["start"].alias("start"), s["kind"].alias("kind"))),
                         lambda s: s["start"] >= s["at"])
        label = lambda kind: F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), kind + 1), F.lit(">"))
        last = piece(F.array_max(F.transform(found, lambda s: s["end"])), F.length(text))
        return F.concat(F.array_join(F.transform(heads, lambda s: F.concat(piece(s["at"], s["start"]), label(s["kind"]))), ""), last)
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{page}}}"), F.lit(0))
    return let(cut, lambda pages: let(spans, lambda found: replace(pages, found)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets; null stays null."""
    spans = "_personal_data"
    while spans in docs.columns:
        spans += "_"
    found = find_personal_data(docs, text, spans)
    return found.withColumn(text, F.when(F.size(spans) > 0, _without(F.col(text), F.col(spans))).otherwise(F.col(text))).drop(spans)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of each fixed kind, a digest of those spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *[count(k).alias(f"n_{KINDS[k]}") for k in range(4)],
                        F.sha2(named(fixed), 256).alias("base_sha256"), named(F.col("spans")).alias("spans"))
