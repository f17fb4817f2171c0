"""Find personal data in texts by weak supervision.

Patterns propose spans: well-formed e-mail and IP addresses, card and phone
numbers, and looser forms (addresses written with "(at)", numbers without a
country code, names after a title).  Three kinds of labelers vote on each span:
a strict pattern, a gazetteer and the words before it; a fourth vote says whether
the span stands alone.  Expectation-maximisation estimates how reliable each
vote is from the counts of vote combinations, without any labelled text.  The
probabilities it gives train the final classifier, a logistic model of the votes
and the span's shape, which decides on the loose forms.  Well-formed ones stay.
"""

from __future__ import annotations

from functools import partial
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.components import stored
from clusterlens.llm.spans import apart, count_of, with_matches, written

#: Well-formed kinds, in their order.  Lookbehinds and possessive repeats only keep long texts from being read again and again.
KNOWN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
LOOSE = {
    "written_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}){1,8}",
    "number": r"(?<![0-9+().\x20-])\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9.-])",
    "name": rf"\b(?:{TITLES})\.?\x20\p{{Lu}}\p{{L}}{{1,30}}(?:\x20\p{{Lu}}\p{{L}}{{1,30}})?",
}
KINDS = [*KNOWN, *LOOSE]
#: Common top-level domains, country calling codes, card issuers' first digits, and given names.
DOMAINS = "com|org|net|edu|gov|io|info|de|fr|es|uk|eu|ch|at|it|nl"
CALLING = "1|31|32|33|34|39|41|43|44|49|52|54|91"
ISSUERS = "4|5[1-5]|2[2-7]|3[47]|6011|65"
GIVEN = "Anna|Maria|John|James|Mary|Peter|Paul|Laura|Thomas|Michael|Julia|Sophie|Marie|Jean|Pierre|Juan|Carmen|Hans|Klaus|Emma"
#: For each kind: strict form, gazetteer, and cue words just before a span.
LABELERS = {
    "email": (r"^[A-Za-z0-9][^@]*@[^@]+\.[A-Za-z]{2,}$", rf"\.(?i:{DOMAINS})$", r"(?i:mail|contact|write|correo|courriel)"),
    "ip": (r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$", r"^(?!0|127\.|255\.)", r"(?i:\bip\b|host|server|address|login)"),
    "card": (r"^([0-9]{15,16}|([0-9]{4}[ -]){3}[0-9]{4})$", rf"^({ISSUERS})", r"(?i:card|visa|credit|payment|karte|tarjeta|carte)"),
    "phone": (r"^\+[0-9]{1,3}[ (]", rf"^\+({CALLING})[^0-9]", r"(?i:phone|call|tel|fax|mobil)"),
    "written_email": (r"[(\[]at[)\]].+[(\[]dot[)\]]", rf"(?i:{DOMAINS})$", r"(?i:mail|contact|write|correo|courriel)"),
    "number": (r"^\(?[0-9]{3}\)?.[0-9]{3}.[0-9]{4}$", r"^\(?[2-9]", r"(?i:phone|call|tel|fax|mobil)"),
    "name": (r"\p{Lu}\p{L}+ \p{Lu}\p{L}+$", rf" ({GIVEN})\b", r"(?i:name|dear|contact|sincerely|signed|from)"),
}
VOTES = ["strict", "listed", "cued", "alone"]
FEATURES = [*VOTES, "long"]
#: Rounds of expectation-maximisation and of the classifier's training, and imagined spans that steady small counts.
ROUNDS, TRAINING, PRIOR = 50, 400, 2.0

Row = tuple[str, dict[str, int], float]


def valid(kind: str, span: Column) -> Column:
    """Whether a well-formed match passes the check of its kind."""
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        backwards = F.reverse(digits)

        def worth(i: Column) -> Column:
            digit = F.substring(backwards, i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

        total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, i: s + worth(i))
        return F.when(F.length(digits).between(13, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def voted(kind: str, span: Column) -> Column:
    """A span with its kind, the labelers' votes and its shape."""
    strict, listed, cue = LABELERS[kind]
    flags = {
        "strict": span["value"].rlike(strict),
        "listed": span["value"].rlike(listed),
        "cued": span["before"].rlike(cue),
        "alone": ~span["before"].rlike(r"[\p{L}0-9]$") & ~span["after"].rlike(r"[\p{L}0-9]"),
        "long": span["end"] - span["start"] > 16,
    }
    return F.struct(
        span["start"].alias("start"), span["end"].alias("end"), F.lit(kind).alias("kind"), *[f.cast("int").alias(n) for n, f in flags.items()]
    )


def probabilities(rows: list[Row]) -> list[float]:
    """How likely each vote combination marks personal data, by expectation-maximisation.

    ``rows`` hold kind, votes and number of spans.  Votes are taken as
    independent given the truth; each kind has its own share of true spans.
    """
    right = {(v, y): 0.8 if y else 0.3 for v in VOTES for y in (0, 1)}
    share = {kind: 0.5 for kind, _, _ in rows}
    for _ in range(ROUNDS):
        likely = []
        for kind, votes, _ in rows:
            side = [share[kind] if y else 1 - share[kind] for y in (0, 1)]
            for v in VOTES:
                side = [s * (right[v, y] if votes[v] else 1 - right[v, y]) for y, s in enumerate(side)]
            likely.append(side[1] / (side[0] + side[1]))
        for kind in share:
            own = [(p, n) for p, (k, _, n) in zip(likely, rows) if k == kind]
            share[kind] = (PRIOR / 2 + sum(p * n for p, n in own)) / (PRIOR + sum(n for _, n in own))
        for v in VOTES:
            for y in (0, 1):
                weight = [(p if y else 1 - p) * n for p, (_, _, n) in zip(likely, rows)]
                yes = sum(w for w, (_, votes, _) in zip(weight, rows) if votes[v])
                right[v, y] = (PRIOR * (0.8 if y else 0.3) + yes) / (PRIOR + sum(weight))
    return likely


def classifier(rows: list[Row], likely: list[float]) -> dict[str, float]:
    """Weights of a logistic model of kinds and features, trained on the probabilities."""
    weights = dict.fromkeys([*KINDS, *FEATURES], 0.0)
    total = sum(n for _, _, n in rows)
    for _ in range(TRAINING):
        change = dict.fromkeys(weights, 0.0)
        for (kind, flags, n), p in zip(rows, likely):
            active = [kind, *(f for f in FEATURES if flags[f])]
            error = n / total * (p - 1 / (1 + exp(-sum(weights[a] for a in active))))
            for a in active:
                change[a] += error
        weights = {a: w + 2.0 * change[a] - 0.001 * w for a, w in weights.items()}
    return weights


def personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``df`` but the text, with arrays of spans ``known`` and ``personal``.

    ``known`` has the well-formed spans; ``personal`` also those loose ones that
    the classifier accepts and that overlap no known one.  A null or empty text
    has none.  Columns of ``df`` with the names of kinds are dropped.  What the
    driver gathers are counts of vote combinations, at most 32 for each kind.
    """
    found = with_matches(df.drop(*KINDS, "known", "loose", "personal"), text, KNOWN | LOOSE)
    found = found.withColumns({k: F.filter(k, partial(valid, k)) for k in KNOWN if k != "email"})
    votes = lambda kinds: F.concat(*(F.transform(k, partial(voted, k)) for k in kinds))
    spans = found.withColumns({"known": votes(KNOWN), "loose": votes(LOOSE)}).drop(text, *KINDS)
    spans = stored(spans, "personal-data")
    each = spans.select(F.explode(F.concat("known", "loose")).alias("s")).groupBy("s.kind", *[f"s.{f}" for f in FEATURES]).count()
    rows = [(r.kind, {f: r[f] for f in FEATURES}, float(r["count"])) for r in each.orderBy("kind", *FEATURES).collect()]
    weights = classifier(rows, probabilities(rows)) if rows else dict.fromkeys([*KINDS, *FEATURES], 0.0)
    kind_weight = F.create_map(*[x for k in KINDS for x in (F.lit(k), F.lit(weights[k]))])
    score = lambda s: sum((s[f] * F.lit(weights[f]) for f in FEATURES), kind_weight[s["kind"]])
    place = F.create_map(*[x for i, k in enumerate(KINDS) for x in (F.lit(k), F.lit(i))])
    plain = lambda array: F.array_sort(
        F.transform(array, lambda s: F.struct(place[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )
    accepted = apart(F.filter("loose", lambda s: score(s) > 0), F.col("known"))
    return spans.withColumn("personal", plain(F.concat("known", accepted))).withColumn("known", plain(F.col("known"))).drop("loose")


def spans_and_digest(df: DataFrame, text: str = "text") -> DataFrame:
    """Counts of known kinds, a digest of the known spans, and all spans as text."""
    found = personal_data(df, text)
    return found.select(
        *[c for c in df.columns if c != text],
        *[count_of(k).alias(f"n_{k}") for k in KNOWN],
        F.sha2(written(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        written(F.col("personal")).alias("spans"),
    )
