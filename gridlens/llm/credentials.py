"""Secrets in texts: strong patterns, and weak parts that only count together.

A password-like word or an address is no secret by itself. Weak parts are reported when a complementary
part lies within the same scope: an identifier or an endpoint beside a secret. Built-in functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.spans import SPANS, listed, matches, of_kind, replaced

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{16,}+"

#: Weak parts. A login name or account; a long mixed token; an address of a service.
LOGIN = r"""(?i:user_?name|user|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@-]{3,}"""
TOKEN = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{24,}+"
)
ENDPOINT = r"""(?i:https?|ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+"""

STRONG = ["assign", "access", "hex"]
WEAK = ["login", "token", "endpoint"]
#: Which role a part plays in a credential.
ROLE = {"assign": "secret", "hex": "secret", "token": "secret", "access": "holder", "login": "holder", "endpoint": "holder"}
SCORES = {"assign": 0.9, "access": 0.95, "hex": 0.7, "login": 0.5, "token": 0.6, "endpoint": 0.5}


def _spans(found: Column, kind: str) -> Column:
    return of_kind(found, kind, (STRONG + WEAK).index(kind), lambda m: F.lit(SCORES[kind]))


def strong_spans(text: Column) -> Column:
    """Assigned secrets of 12 or more characters, access ids of 18 or more, hexadecimal runs of 16 or more."""
    assigned = F.filter(matches(text, ASSIGN, group=2), lambda m: F.length(m["part"]) >= 12)
    access = F.filter(matches(F.when(text.contains("AKIA"), text), ACCESS), lambda m: F.length(m["value"]) >= 18)
    return F.concat(_spans(assigned, "assign"), _spans(access, "access"), _spans(matches(text, HEX), "hex"))


def weak_spans(text: Column) -> Column:
    return F.concat(
        _spans(matches(text, LOGIN), "login"),
        _spans(matches(text, TOKEN), "token"),
        _spans(matches(F.when(text.contains("://"), text), ENDPOINT), "endpoint"),
    )


def _linked(texts: DataFrame, scope: int) -> DataFrame:
    """For each text (key, text) its weak spans that have a complementary part within `scope` code points."""
    text = F.col("text")
    parts = (
        texts.select("key", F.explode(F.concat(strong_spans(text), weak_spans(text))).alias("s"))
        .distinct()
        .withColumn("role", F.when(F.col("s.kind").isin([k for k, r in ROLE.items() if r == "secret"]), "secret").otherwise("holder"))
    )
    # an interval join on cells as wide as the scope: a part is near only parts of its own and the next cells
    cell = lambda at: F.floor(at / F.lit(scope))
    cells = F.explode(F.sequence(cell(F.col("s.start")), cell(F.col("s.end"))))
    weak = parts.where(F.col("s.kind").isin(WEAK)).withColumn("cell", cells).alias("w")
    other = (
        parts.withColumn("cell", F.explode(F.sequence(cell(F.col("s.start")) - 1, cell(F.col("s.end")) + 1))).alias("o")
    )
    near = (
        (F.col("w.key") == F.col("o.key"))
        & (F.col("w.cell") == F.col("o.cell"))
        & (F.col("w.role") != F.col("o.role"))
        & (F.col("o.s.start") < F.col("w.s.end") + scope)
        & (F.col("o.s.end") > F.col("w.s.start") - scope)
    )
    linked = weak.join(other, near, "left_semi")
    # a long part can be linked in several cells
    return linked.groupBy("key").agg(F.collect_set("s").alias("weak"))


def _located(docs: DataFrame, text_col: str, scope: int = 200) -> DataFrame:
    """Each row as a struct (`row`), its `text` and its `spans`. Only rows with weak parts are joined with their links."""
    text = F.col("text")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    has_weak = F.coalesce(text.rlike(LOGIN) | text.rlike(TOKEN) | (text.contains("://") & text.rlike(ENDPOINT)), F.lit(False))
    none = F.array().cast(SPANS)
    keyed = rows.where(has_weak).withColumn("key", F.struct(F.xxhash64(text), F.length(text), F.crc32(text.cast("binary"))))
    joined = keyed.join(_linked(keyed.select("key", "text"), scope), "key", "left").select("row", "text", F.coalesce("weak", none).alias("weak"))
    both = joined.unionAll(rows.where(~has_weak).withColumn("weak", none))
    return both.select("row", "text", F.array_sort(F.concat(strong_spans(text), "weak")).alias("spans"))


def find_credentials(docs: DataFrame, text_col: str = "text", scope: int = 200) -> DataFrame:
    """Adds `credentials`: an array of spans (kind, start, end in code points, score), by start.

    Strong kinds (assign, access, hex) are always listed. Weak kinds (login, token, endpoint) are listed
    only with a complementary part (a secret beside a holder) at most `scope` code points away in the same text.
    A null or empty text has no spans. Equal texts have equal spans, and repeated rows stay; a column named
    `credentials` is replaced. A part longer than the scope still links with all parts near it.
    """
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "credentials"]
    return _located(docs, text_col, scope).select(*kept, F.col("spans").alias("credentials"))


def mask_credentials(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """The rows with every found secret in their texts replaced by the mask; other columns stay.

    Overlapping spans are masked together. A null text stays null.
    """
    found = _located(docs, text_col).withColumn("text", replaced(F.col("text"), F.col("spans"), mask))
    return found.select(*((F.col("text") if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def credential_summary(docs: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: counts by strong kind, a digest of the strong spans and the list of all spans."""
    found = find_credentials(docs.select(key, text_col), text_col)
    spans = F.col("credentials")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = {f"n_{k}": (F.size(spans) - F.size(F.array_remove(kinds, k))).cast("long") for k in STRONG}
    return found.select(
        key,
        *(c.alias(n) for n, c in counts.items()),
        F.sha2(listed(F.filter(spans, lambda s: s["order"] < len(STRONG))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )
