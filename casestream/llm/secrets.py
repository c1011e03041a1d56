"""Secret scanning that knows who else has a value.

Credentials are found by pattern in whole texts. A value that many owners have is an example that
people copy; one that few owners have looks live. Generic keys, whose pattern alone proves little,
are reported only when few owners have them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casestream.llm.tables import read_table, staged

#: Pattern, group that holds the value, and the least length of that value, in order of precedence.
KINDS: dict[str, tuple[str, int, int]] = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "key": (r"[A-Za-z0-9_-]{24,}", 0, 24),
}
#: What must occur in a text for a kind to be looked for: cheap tests that no match fails.
HINTS: dict[str, str] = {
    "assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA", "hex": r"[0-9a-f]{24}", "key": r"[A-Za-z0-9_-]{24}",
}
ALWAYS_REPORTED = ("assign", "access", "hex")
#: A generic key holds a digit, a capital and a small letter.
MIXED = r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])"
#: A value with more owners than this is a copied example.
MAX_OWNERS = 2


def _pieces(text: Column, kind: str) -> Column:
    """The text cut at the ends of all matches: every second piece is a match.

    The cuts are marked with two control characters, which the text itself is first rid of by
    putting another one in their place, so that positions stay as they are.
    """
    plain = F.translate(text, "\x01\x02", "\x03\x03")
    marked = F.regexp_replace(plain, KINDS[kind][0], "\x01$0\x02")
    return F.when(text.rlike(HINTS[kind]), F.split(marked, "[\x01\x02]", -1))


def find_candidates(docs: DataFrame, id_col: str, text_col: str, repo_col: str, owner_col: str) -> DataFrame:
    """One row for each match, and one with null ``kind`` for each document without any.

    Columns: ``_row`` (one value for each input row), ``id``, ``repo``, ``owner``, ``kind``,
    ``start``, ``end`` (code points, end exclusive) and ``value_hash``.
    """
    names = list(KINDS)
    cut = F.filter(
        F.array(*[F.struct(F.lit(i).alias("kind"), _pieces(F.col(text_col), name).alias("pieces")) for i, name in enumerate(names)]),
        lambda x: F.size(x["pieces"]) > 1,
    )
    named = docs.select(  # rows are numbered before they are multiplied
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("id"), F.col(repo_col).alias("repo"),
        F.col(owner_col).alias("owner"), cut.alias("_cuts"),
    )
    rows = named.select("_row", "id", "repo", "owner", F.explode_outer("_cuts").alias("_cut"))
    pieces = rows.select(
        "_row", "id", "repo", "owner", F.col("_cut.kind").alias("_kind"), F.posexplode_outer("_cut.pieces").alias("_at", "_piece")
    )
    lengths = pieces.select(  # texts between matches stay behind, only their lengths travel
        "_row", "id", "repo", "owner", "_kind", "_at", F.length("_piece").cast("long").alias("_length"),
        F.when(F.col("_at") % 2 == 1, F.col("_piece")).alias("_match"),
    )
    before = Window.partitionBy("_row", "_kind").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    placed = lengths.withColumn("start", F.coalesce(F.sum("_length").over(before), F.lit(0)))
    value, enough = F.lit(None).cast("string"), F.lit(False)
    for i, name in enumerate(names):
        pattern, group, least = KINDS[name]
        own = F.regexp_extract("_match", pattern, group) if group else F.col("_match")
        fits = F.length(own) >= least
        if name not in ALWAYS_REPORTED:
            fits = fits & own.rlike(MIXED)
        value = F.when(F.col("_kind") == i, own).otherwise(value)
        enough = F.when(F.col("_kind") == i, fits).otherwise(enough)
    matched = F.col("_match").isNotNull() & enough
    first = F.coalesce(F.col("_at"), F.lit(0)) == 0  # keeps a row of every document
    return placed.where(matched | first).select(
        "_row", "id", "repo", "owner",
        F.when(matched, F.element_at(F.array(*map(F.lit, names)), F.col("_kind") + 1)).alias("kind"),
        F.when(matched, F.col("_kind")).alias("rank"),
        "start", (F.col("start") + F.col("_length")).alias("end"), F.when(matched, F.xxhash64(value)).alias("value_hash"),
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """In how many repositories, and with how many owners, each candidate value occurs."""
    return (
        candidates.where("value_hash is not null")
        .groupBy("value_hash", "owner", "repo").agg(F.count("*").alias("_n"))
        .groupBy("value_hash", "owner").agg(F.count("*").alias("_repos"))
        .groupBy("value_hash").agg(F.sum("_repos").alias("repos"), F.count("*").alias("owners"))
    )


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source",
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """One row for each document: its id and ``secrets``, in order of start, then kind.

    Each secret has ``start``, ``rank`` and ``kind`` of its pattern, ``end``, ``repos``, ``owners``
    and ``live`` (few enough owners). Null and empty texts have none; repeated rows are scanned each
    for itself; a null owner or repository counts as one.
    """
    found = staged(find_candidates(docs, id_col, text_col, repo_col, owner_col), "secret_candidates")
    known = found.join(staged(ownership(found), "secret_owners"), "value_hash", "left")
    live = F.col("owners") <= max_owners
    reported = F.col("kind").isin(*ALWAYS_REPORTED) | live
    secret = F.when(reported, F.struct("start", "rank", "kind", "end", "repos", "owners", live.alias("live")))
    return known.groupBy("_row", F.col("id").alias(id_col)).agg(F.sort_array(F.collect_list(secret)).alias("secrets")).drop("_row")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, and how many of them look live."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*ALWAYS_REPORTED))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
