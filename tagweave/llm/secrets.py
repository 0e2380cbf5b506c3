"""Find credentials in texts and link their parts.

Labelled secrets, cloud access ids and long hexadecimal strings are reported
wherever they stand. Weaker candidates (user names, unlabelled random tokens,
short passwords, service addresses) are noise on their own. They are
reported only where complementary parts of a credential lie within reach:
a secret needs an identifier, and identifiers and addresses need a secret.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagweave.llm.common import whole_text, written
from tagweave.llm.matches import match_pieces, match_spans
from tagweave.sources.tables import read_table

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "user", "token", "pass", "endpoint")
BASE_KINDS = KINDS[:3]

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "user": r"""(?i)\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{2,}""",
    "token": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}={0,2}",
    "pass": r"""(?i)\b(?:pass|pwd|pw|passphrase)["']?\x20*[:=]\x20*["']?[^\s"',;]{4,}""",
    "endpoint": r"""\b(?:https?|ftps?|ssh|ldaps?|amqps?|redis|mongodb|mysql|postgres(?:ql)?|jdbc:[a-z]{1,20})://[^\s"'<>]+""",
}

IDENTIFIERS = ("access", "user")
SECRETS = ("assign", "hex", "token", "pass")


def _keep(kind: str):
    if kind == "assign":
        return lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6
    if kind == "token":
        return lambda m: m.rlike("[a-z]") & m.rlike("[A-Z]") & m.rlike("[0-9]")
    return lambda m: m.isNotNull()


def _linked(spans: DataFrame, reach: int) -> DataFrame:
    """The weak spans that belong to a credential.

    An interval join: a secret's neighbourhood is cut into cells as wide as
    the reach and joined with the parts that start in each. Since parts don't
    overlap within a kind, a neighbourhood holds a bounded number of them.
    """
    cell = lambda x: F.floor(x / reach)
    secrets = spans.where(F.col("kind").isin(*SECRETS)).withColumn(
        "cell", F.explode(F.sequence(cell(F.greatest(F.col("start") - reach, F.lit(0))), cell(F.col("end") + reach)))
    )
    others = spans.select(
        F.col("row").alias("other_row"), cell(F.col("start")).alias("other_cell"),
        F.struct("kind", "start", "end").alias("other"),
    )
    near = (
        (F.col("row") == F.col("other_row"))
        & (F.col("cell") == F.col("other_cell"))
        & F.col("other.start").between(F.col("start") - reach, F.col("end") + reach)
    )
    groups = (
        secrets.join(others, near)
        .groupBy("row", "kind", "start", "end")
        .agg(F.collect_set("other").alias("others"))
    )
    base = F.col("kind").isin(*BASE_KINDS)
    covered = F.exists(
        "others",
        lambda o: o["kind"].isin(*BASE_KINDS) & (o["start"] < F.col("end")) & (o["end"] > F.col("start")),
    )
    identified = F.exists("others", lambda o: o["kind"].isin(*IDENTIFIERS))
    parts = F.filter("others", lambda o: o["kind"].isin("user", "endpoint"))
    own = F.array(F.struct("kind", "start", "end"))
    found = F.when(base, parts).when(identified & ~covered, F.concat(parts, own))
    return groups.select("row", F.explode(found).alias("span")).select("row", "span.*").distinct()


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_spans, spans) for every row.

    Spans are arrays of (start, place, kind, end) in order, ``place`` being
    that of the kind in ``KINDS``; positions count code points and the end is
    exclusive. Weak parts count as near if they start within ``reach``
    characters of a secret. A null text counts as empty, an empty text has no
    spans, and rows that repeat get a result each.
    """
    text = F.col("text")
    rows = docs.select("doc_id", whole_text().alias("text")).withColumn("row", F.monotonically_increasing_id())
    pieces = [match_pieces(text, p, _keep(k)).alias(k) for k, p in PATTERNS.items()]
    scanned = written(rows.select("row", "doc_id", *pieces), "secret-matches")
    each = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("pieces")) for k in KINDS])
    by_kind = scanned.select("row", F.explode(each).alias("found")).select("row", "found.*").where("pieces IS NOT NULL")
    spans = written(match_spans(by_kind, ["row", "kind"]).drop("note"), "secret-spans")
    kinds = F.array(*map(F.lit, KINDS))
    span = F.struct("start", F.array_position(kinds, F.col("kind")).alias("place"), "kind", "end")
    grouped = (
        spans.where(F.col("kind").isin(*BASE_KINDS))
        .unionByName(_linked(spans, reach).select("row", "kind", "start", "end"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
        .withColumnRenamed("row", "span_row")
    )
    joined = scanned.select("row", "doc_id").join(grouped, F.col("row") == F.col("span_row"), "left")
    spans_or_none = F.coalesce("spans", F.filter(F.array(F.struct(
        F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("place"),
        F.lit("").alias("kind"), F.lit(0).cast("bigint").alias("end"),
    )), lambda s: F.lit(False)))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return joined.select("doc_id", spans_or_none.alias("spans")).select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS)).alias("base_spans"),
        "spans",
    )


def _listed(spans: str):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets and linked credential parts in every document, as kind:start:end."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex",
        F.sha2(_listed("base_spans"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
