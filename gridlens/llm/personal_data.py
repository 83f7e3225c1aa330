"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Built-in functions only; every text is read whole, in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.spans import listed, matches, of_kind

# The loops are possessive and start where a run of their characters starts (or where the last match
# ended), so that a long run is read once.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
SOCIAL_SECURITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"

#: Words near a span that make its kind more likely.
CONTEXT = {
    "email": r"mail|contact|write|address",
    "ip": r"\bip\b|address|host|server|login",
    "card": r"card|visa|master|amex|payment|credit|debit|cvv|expir",
    "phone": r"phone|call|tel\b|mobile|fax|contact",
    "iban": r"iban|bank|account|transfer|konto|compte|cuenta",
    "ssn": r"\bssn\b|social|security|tax",
}
#: Kinds in the order of the listing, and the score of a span without any such word.
BASE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.6}
ADDED = {"iban": 0.9, "ssn": 0.3}
BONUS = 0.3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    each = F.transform(
        F.reverse(F.filter(F.split(number, ""), lambda c: c != "")),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
            c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(each, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number without spaces passes the mod-97 checksum."""
    turned = F.concat(F.substring(account, 5, 64), F.substring(account, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    rest = F.aggregate(
        F.transform(F.filter(F.split(turned, ""), lambda c: c != ""), value),
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return rest == 1


def _score(kind: str, plain: float):
    return lambda m: F.when(F.lower(m["near"]).rlike(CONTEXT[kind]), F.lit(min(1.0, plain + BONUS))).otherwise(F.lit(plain))


def find_personal_data(
    docs: DataFrame, text_col: str = "text", context: int = 40, threshold: float = 0.5
) -> DataFrame:
    """Adds `personal_data`: an array of spans (kind, start, end in code points, score), by kind, then start.

    Emails, IP addresses, card numbers and phone numbers that pass their checks are always listed; their
    score tells how much the words within `context` code points support them. Account numbers (iban) need
    their checksum, and numbers without one (ssn) need supporting words: they are listed from a score of
    `threshold`. A null or empty text has no spans; rows and their other columns stay as they are, a column
    named `personal_data` is replaced.
    """
    text = F.col(text_col)
    octets = lambda m: F.forall(F.split(m["value"], r"\."), lambda p: p.rlike(r"^0*([0-9]|[1-9][0-9]|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    count = lambda m: F.length(digits(m["value"]))
    checks = {
        "email": (EMAIL, None, "@"),
        "ip": (IP, octets, "."),
        "card": (CARD, lambda m: count(m).between(13, 19) & luhn(digits(m["value"])), None),
        "phone": (PHONE, lambda m: count(m).between(9, 15), "+"),
        "iban": (IBAN, lambda m: mod_97(F.regexp_replace(m["value"], " ", "")), None),
        "ssn": (SOCIAL_SECURITY, None, "-"),
    }
    found = []
    for order, (kind, plain) in enumerate((BASE | ADDED).items()):
        pattern, check, needs = checks[kind]
        spans = matches(text if needs is None else F.when(text.contains(needs), text), pattern, context=context)
        spans = of_kind(F.filter(spans, check) if check else spans, kind, order, _score(kind, plain))
        found.append(F.filter(spans, lambda s: s["score"] >= threshold) if kind in ADDED else spans)
    return docs.withColumn("personal_data", F.concat(*found))


def personal_data_summary(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts by kind, a digest of the always-listed spans and the list of all spans."""
    found = find_personal_data(docs.select(key, text_col), text_col)
    spans = F.col("personal_data")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = {f"n_{k}": (F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long") for k in BASE}
    return found.select(
        key,
        *(c.alias(n) for n, c in counts.items()),
        F.sha2(listed(F.filter(spans, lambda s: s["order"] < len(BASE))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["score"])), F.lit(0.0)).alias("highest_score"),
    )
