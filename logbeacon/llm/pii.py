"""Personal data in texts, found and masked with SQL functions only.

For each kind a regular expression proposes spans, a check confirms them (Luhn
for cards, the remainder by 97 for bank accounts, ranges and digit counts for
the others), and words of the kind within ``NEAR`` characters raise the score.
Spans that score ``MIN_SCORE`` or more are reported.  Email and internet
addresses, cards and phone numbers reach that by their check alone, and so do
bank accounts; social security numbers need a word beside them.

Patterns never go back over what they have matched, so the time stays in
proportion to the length of a text, long runs of digits or letters included.

Defined results: a null or empty text has no spans, and masking leaves it as it
is; repeated rows are treated alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.llm.frames import free_name, table

NEAR = 40
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_account(value: Column) -> Column:
    """The remainder of a bank account number by 97, letters read as 10 to 35, is 1."""
    plain = F.replace(value, F.lit(" "))
    turned = F.concat(F.substring(plain, 5, 100), F.substring(plain, 1, 4))
    places = F.transform(F.split(turned, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    rest = F.aggregate(places, F.lit(0), lambda r, d: (r * F.when(d > 9, 100).otherwise(10) + d) % 97)
    return rest == 1


#: Characters of a bank account number after its country and check digits, by country.
_ACCOUNT_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK", 17: "CH|HR|LI|LV",
    18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL", 20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST",
    22: "IS|TR", 23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 25: "BR|EG|PS|QA|UA",
    26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU",
}


def _account_pattern() -> str:
    """An account ends where its country's numbers do, whatever follows; those of other countries run on."""
    known = [rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n}}}" for n, c in _ACCOUNT_LENGTHS.items()]
    other = rf"(?!{'|'.join(_ACCOUNT_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data looks, is checked and is spoken of."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str


#: In the order in which spans are reported.
KINDS = (
    Kind(
        "email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
        lambda v: F.lit(True), 0.7, "e-?mail|mailto|courriel|correo|contact",
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
        lambda v: v.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"), 0.5, r"\bip\b|address|adresse|server|host",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card, 0.6, "card|visa|master|credit|karte|carte|tarjeta"),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
        lambda v: F.length(_digits(v)).between(9, 15), 0.6, r"phone|\btel\b|call|mobile|fax|appel|llam|ruf",
    ),
    Kind(
        "iban", _account_pattern(), "",
        _is_account, 0.6, "iban|account|konto|compte|cuenta|bank",
    ),
    Kind(
        "ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", "-",
        lambda v: F.lit(True), 0.3, r"\bssn\b|social security",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")

#: Masks go in this order: what may hold the digits of another kind comes first.
_MASK_ORDER = ("email", "phone", "iban", "card", "ip", "ssn")


def _score(kind: Kind, value: Column, before: Column, after: Column) -> Column:
    """The score of one proposed span; zero when its check fails."""
    near = F.lower(F.concat(F.right(before, F.lit(NEAR)), F.lit(" "), F.left(after, F.lit(NEAR))))
    return F.when(kind.valid(value), kind.score + F.when(near.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)).otherwise(0.0)


def _proposed(df: DataFrame, text: str, kind: Kind, hits: str, gaps: str) -> DataFrame:
    """Add the matches of a kind, and the pieces of text between them (null without a match)."""
    has = F.contains(F.col(text), F.lit(kind.hint)) if kind.hint else F.col(text).rlike("[0-9]")
    df = df.withColumn(hits, F.when(has, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))))
    return df.withColumn(gaps, F.when(F.size(hits) > 0, F.split(text, kind.pattern, -1)))


def _scored(kind: Kind, hits: str, gaps: str) -> Column:
    """The matches with the piece before each, and their score."""
    return F.transform(
        F.when(F.col(gaps).isNotNull(), F.col(hits)),
        lambda v, i: F.struct(
            v.alias("text"), F.get(gaps, i).alias("before"), _score(kind, v, F.get(gaps, i), F.get(gaps, i + 1)).alias("score")
        ),
    )


def _spans(kind: Kind, scored: Column) -> Column:
    """Confirmed spans with their positions in code points, the end exclusive."""
    empty = F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int,text:string,score:double>>)")

    def step(state: Column, item: Column) -> Column:
        start = state["at"] + F.length(item["before"])
        end = start + F.length(item["text"])
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), item["text"].alias("text"), item["score"].alias("score"))
        return F.struct(end.alias("at"), F.when(item["score"] >= MIN_SCORE, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    walked = F.aggregate(scored, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])
    return F.coalesce(walked, empty)


def find_personal_data(documents: DataFrame, text: str = "text", into: str = "spans") -> DataFrame:
    """Add an array of spans (kind, start, end, text, score), by kind and then by start."""
    hits, gaps, scored = (free_name([*documents.columns, into], c) for c in ("hits", "gaps", "scored"))
    df, found = documents, []
    for kind in KINDS:
        column = free_name([*df.columns, into], f"{kind.name}_spans")
        df = _proposed(df, text, kind, hits, gaps).withColumn(scored, _scored(kind, hits, gaps))
        df = df.withColumn(column, _spans(kind, F.col(scored))).drop(hits, gaps, scored)
        found.append(column)
    return df.withColumn(into, F.concat(*found)).drop(*found)


def _shown(kind: Kind, scored: str) -> Column:
    """Each match with the piece before it, confirmed ones replaced by the name of their kind."""
    label = F.lit(f"<{kind.name.upper()}>")
    return F.transform(scored, lambda m: F.concat(m["before"], F.when(m["score"] >= MIN_SCORE, label).otherwise(m["text"])))


def mask_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every confirmed span by the name of its kind, such as ``<EMAIL>``; columns stay as they are."""
    hits, gaps, scored = (free_name(documents.columns, c) for c in ("hits", "gaps", "scored"))
    df = documents
    for kind in sorted(KINDS, key=lambda k: _MASK_ORDER.index(k.name)):
        df = _proposed(df, text, kind, hits, gaps).withColumn(scored, _scored(kind, hits, gaps))
        masked = F.concat(F.array_join(_shown(kind, scored), ""), F.element_at(gaps, -1))
        df = df.withColumn(text, F.coalesce(masked, F.col(text))).drop(hits, gaps, scored)
    return df.select(*documents.columns)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of every document, with counts and a digest of the four basic kinds."""
    found = find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(_count, BASE_KINDS), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
