"""Personal data: four exact formats, and further identifiers by weak supervision.

E-mail and IP addresses, payment cards and phone numbers follow fixed formats and are
always reported.  Other tokens with digits may be keys, account numbers or harmless.  For
these, three labelers vote - a regex on the token's form, a gazetteer of words that announce
identifiers, and the signs around the token - each yes, no or nothing.  Expectation
maximisation over the counts of vote patterns estimates how reliable each labeler is, and so
how likely every pattern marks an identifier.  With those likelihoods as labels, a naive
Bayes classifier over the token's form decides about each token.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.common import let, table

# Possessive repetition and the looks behind keep the search linear: a run of characters is
# tried once, from its first character.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Tokens of eight characters or more, up to space, quotes, brackets or separators.
TOKEN = r"[^\x00-\x20\"'()<>\[\]{},;:=#*$%&|!?]{8,}+"
#: Words that announce an identifier when they stand just before it.
ANNOUNCING = ("account", "apikey", "api_key", "auth", "bearer", "card", "iban", "id", "key", "passport",
              "password", "passwd", "pin", "secret", "session", "ssn", "token", "user")
KINDS = ("email", "ip", "card", "phone", "identifier")
LABELERS = ("by_form", "by_gazetteer", "by_context")
FEATURES = ("length", "digits", "letters", "before")


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _found(text: Column, pattern: str, valid) -> Column:
    """Spans (s, e) in code points of the leftmost, non-overlapping matches that are valid.

    Their places follow from the lengths of the matches and of what lies between them.
    """
    none = F.array().cast("array<struct<s:int,e:int>>")

    def placed(m: Column, gaps: Column) -> Column:
        steps = F.transform(m, lambda x, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(x).alias("n"),
                                                     valid(x).alias("ok")))
        start = F.struct(F.lit(0).alias("at"), none.alias("out"))
        return F.aggregate(steps, start, lambda a, x: F.struct(
            (a["at"] + x["gap"] + x["n"]).alias("at"),
            F.when(x["ok"], F.concat(a["out"], F.array(F.struct(
                (a["at"] + x["gap"]).alias("s"), (a["at"] + x["gap"] + x["n"]).alias("e")))))
            .otherwise(a["out"]).alias("out")))["out"]

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(
        F.exists(m, valid), let(F.split(text, pattern), lambda gaps: placed(m, gaps))).otherwise(none))


def base_spans(text: Column) -> dict[str, Column]:
    """Spans per fixed format; ``text`` must not be null."""
    none = F.array().cast("array<struct<s:int,e:int>>")
    return {
        "email": F.when(text.contains("@"), _found(text, EMAIL, lambda x: F.lit(True))).otherwise(none),
        "ip": _found(text, IP, lambda x: F.forall(F.split(x, r"\."), lambda p: p.cast("double") <= 255)),
        "card": _found(text, CARD, lambda x: F.length(x).between(13, 37) & F.length(_digits(x)).between(13, 19)
                       & F.call_function("luhn_check", _digits(x))),
        "phone": F.when(text.contains("+"), _found(text, PHONE, lambda x: F.length(_digits(x)).between(9, 15)))
        .otherwise(none),
    }


def _candidates(text: Column, taken: Column) -> Column:
    """Tokens with a digit outside ``taken`` spans: place, votes and features."""
    def described(x: Column) -> Column:
        token = F.substring(text, x["s"] + 1, x["e"] - x["s"])
        start = F.greatest(x["s"] - 24, F.lit(0))
        before = F.lower(F.substring(text, start + 1, x["s"] - start))
        share = F.length(_digits(token)) / F.length(token)
        announced = F.regexp_extract(before, r"([a-z_]+)[\s\"'=:#]*$", 1)
        vote = {
            "by_form": F.when(token.rlike(r"^(?:[0-9a-fA-F]{24,}|[0-9a-fA-F-]{32,}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,})$"), 1)
            .when(token.rlike(r"^[a-zA-Z]+[0-9]{1,2}$|^https?|/|^[0-9]+[.,][0-9]+$"), 0).otherwise(-1),
            "by_gazetteer": F.when(announced.isin(*ANNOUNCING), 1).when(announced != "", 0).otherwise(-1),
            "by_context": F.when(before.rlike(r"[=:]\s*[\"']?$"), 1).when(before.rlike(r"[a-z.,]\s$"), 0).otherwise(-1),
        }
        feature = {
            "length": F.least(F.floor(F.log2(F.length(token))), F.lit(8)).cast("int"),
            "digits": F.floor(share * 5).cast("int"),
            "letters": F.when(token.rlike("^[0-9a-f-]+$"), 0).when(token.rlike("^[0-9A-F-]+$"), 1)
            .when(token.rlike("^[A-Z0-9-]+$"), 2).when(token.rlike("^[a-z0-9-]+$"), 3).otherwise(4),
            "before": F.when(before.rlike(r"[\"']$"), 1).when(before.rlike(r"[=:]\s*$"), 2).otherwise(0),
        }
        return F.struct(x["s"].alias("s"), x["e"].alias("e"), *[v.alias(k) for k, v in (vote | feature).items()])

    tokens = _found(text, TOKEN, lambda x: x.rlike("[0-9]"))
    free = F.filter(tokens, lambda x: ~F.exists(taken, lambda b: (b["s"] < x["e"]) & (x["s"] < b["e"])))
    return F.when(text.rlike("[0-9]"), F.transform(free, described))


def reliabilities(patterns: dict[tuple[int, ...], float], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Likelihood that each pattern of votes (1, 0, or -1 for none) marks an identifier.

    Two classes with independent labelers, estimated by expectation maximisation from the
    patterns' counts; it starts from labelers that are right four times in five.
    """
    total, m = sum(patterns.values()), len(LABELERS)
    share, says = 0.3, {(j, c, v): 0.8 if v == c else 0.2 for j in range(m) for c in (0, 1) for v in (0, 1)}
    likely: dict[tuple[int, ...], float] = {}
    for _ in range(rounds if total else 0):
        for votes in patterns:
            a, b = share, 1 - share
            for j, v in enumerate(votes):
                if v >= 0:
                    a, b = a * says[j, 1, v], b * says[j, 0, v]
            likely[votes] = a / (a + b)
        share = min(0.99, max(0.01, sum(n * likely[v] for v, n in patterns.items()) / total))
        for j in range(m):
            for c in (0, 1):
                weight = {x: sum(n * (likely[v] if c else 1 - likely[v]) for v, n in patterns.items() if v[j] == x)
                          for x in (0, 1)}
                for x in (0, 1):  # counts of four right and one wrong keep the classes in place
                    says[j, c, x] = (weight[x] + (4 if x == c else 1)) / (weight[0] + weight[1] + 5)
    return likely


def train(docs: DataFrame) -> dict[str, dict[int, float]]:
    """Log-odds per feature value, and the prior under ``""``, learned from all of ``docs``.

    Only counts leave Spark, one for each combination of votes and feature values.
    """
    text = F.coalesce("text", F.lit(""))
    found = let(text, lambda t: let(F.concat(*base_spans(t).values()), lambda taken: _candidates(t, taken)))
    counts = (docs.select(F.explode(found).alias("x")).select(*[F.col(f"x.{c}") for c in LABELERS + FEATURES])
              .groupBy(*LABELERS, *FEATURES).count().collect())
    patterns: dict[tuple[int, ...], float] = defaultdict(float)
    for r in counts:
        patterns[tuple(r[c] for c in LABELERS)] += r["count"]
    likely = reliabilities(patterns)
    sums = {True: defaultdict(lambda: 0.5), False: defaultdict(lambda: 0.5)}
    for r in counts:
        p = likely[tuple(r[c] for c in LABELERS)]
        for side, n in ((True, p * r["count"]), (False, (1 - p) * r["count"])):
            sums[side]["", 0] += n
            for c in FEATURES:
                sums[side][c, r[c]] += n
    prior = {side: sums[side]["", 0] for side in sums}
    model: dict[str, dict[int, float]] = {c: {} for c in ("", *FEATURES)}
    for name, value in {*sums[True], *sums[False]}:
        rate = [sums[side][name, value] / (1 if name == "" else prior[side]) for side in (True, False)]
        model[name][value] = math.log(rate[0] / rate[1])
    return model


def _score(x: Column, model: dict[str, dict[int, float]]) -> Column:
    total = F.lit(model[""].get(0, -1.0))
    for c in FEATURES:
        if model[c]:
            weights = F.create_map(*map(F.lit, chain.from_iterable(sorted(model[c].items()))))
            total = total + F.coalesce(F.element_at(weights, x[c]), F.lit(0.0))
    return total


def spans(text: Column, model: dict[str, dict[int, float]]) -> Column:
    """A struct with an array of spans (s, e) for each of ``KINDS``; null text counts as empty."""
    def all_of(t: Column) -> Column:
        return let(F.struct(*[v.alias(k) for k, v in base_spans(t).items()]), lambda b: F.struct(
            *[b[k].alias(k) for k in KINDS[:4]], F.coalesce(F.transform(
                F.filter(_candidates(t, F.concat(*[b[k] for k in KINDS[:4]])), lambda x: _score(x, model) > 0),
                lambda x: F.struct(x["s"].alias("s"), x["e"].alias("e"))),
                F.array().cast("array<struct<s:int,e:int>>")).alias(KINDS[4])))

    return let(F.coalesce(text, F.lit("")), all_of)


def _named(found: Column, kinds) -> Column:
    """All spans of ``kinds`` in one array, kind by kind, with the kind as ``k``."""
    def of(kind: str) -> Column:
        return F.transform(found[kind], lambda x: F.struct(x["s"].alias("s"), x["e"].alias("e"), F.lit(kind).alias("k")))

    return F.concat(*map(of, kinds))


def _listed(found: Column, kinds) -> Column:
    return F.array_join(F.transform(_named(found, kinds), lambda x: F.concat_ws(":", x["k"], x["s"], x["e"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", spans(F.col("text"), train(docs)).alias("x"))
    return found.select("doc_id", *[F.size(f"x.{k}").cast("long").alias(f"n_{k}") for k in KINDS[:4]],
                        F.sha2(_listed(F.col("x"), KINDS[:4]), 256).alias("base_sha256"),
                        _listed(F.col("x"), KINDS).alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets.

    Overlapping spans become one, named for the first.  Null texts stay null.
    """
    def joined(s: Column) -> Column:
        none = F.array().cast("array<struct<s:int,e:int,k:string>>")

        def add(a: Column, x: Column) -> Column:
            last = F.get(a, F.size(a) - 1)
            longer = F.struct(last["s"].alias("s"), F.greatest(last["e"], x["e"]).alias("e"), last["k"].alias("k"))
            return F.when((F.size(a) > 0) & (x["s"] < last["e"]),
                          F.concat(F.slice(a, 1, F.size(a) - 1), F.array(longer))).otherwise(F.concat(a, F.array(x)))

        return F.aggregate(s, none, add)

    def without(t: Column, s: Column) -> Column:
        def end(i: Column) -> Column:
            return F.when(i > 0, F.get(s, i - 1)["e"]).otherwise(0)

        parts = F.transform(s, lambda x, i: F.concat(F.substring(t, end(i) + 1, x["s"] - end(i)), F.lit("<"), x["k"], F.lit(">")))
        return F.concat(F.array_join(parts, ""), F.substring(t, end(F.size(s)) + 1, F.length(t)))

    model = train(docs)
    text = docs["text"]
    every = let(spans(text, model), lambda f: F.sort_array(_named(f, KINDS)))
    new = let(every, lambda s: F.when(F.size(s) > 0, let(joined(s), lambda j: without(text, j))).otherwise(text))
    return docs.withColumn("text", F.when(text.isNotNull(), new))
