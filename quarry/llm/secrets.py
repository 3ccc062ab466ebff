"""Credentials in texts, told apart by how many owners share them.

Patterns find candidates. Each candidate's hash is then counted over the whole
corpus by distinct owners and repositories: a value that many owners have is an example
from some manual that was copied around, and a value that stays with one or two owners
looks like a live credential. Only hashes of candidates leave their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import count_of_kind, joined_spans, match_spans, written

# Kind, pattern, and the least length of the secret itself, which is the last group or the whole match.
ASSIGNMENT = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+"
)
ASSIGNED_NAME = r"^(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
BASE_KINDS = {
    "assign": (ASSIGNMENT, 12),
    "access": (r"AKIA[A-Z0-9]+", 18),
    "hex": (r"[0-9a-f]{16,}", 16),
}
# Further formats that issuers give their credentials.
ISSUED_KINDS = {
    "private_key": r"-----BEGIN (?:[A-Z ]* )?PRIVATE KEY-----",
    "web_token": r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    "code_host_token": r"\bgh[opsur]_[A-Za-z0-9]{36,}",
    "chat_token": r"\bxox[abprs]-[A-Za-z0-9-]{10,}",
}


def candidates(text: Column) -> Column:
    """Secrets in a text as array<struct<start, end, kind, value>>, ordered by start and then kind as listed."""
    text = F.coalesce(text, F.lit(""))

    def of(kind: str, pattern: str, least: int) -> Column:
        value = lambda s: F.regexp_replace(s["match"], ASSIGNED_NAME, "") if kind == "assign" else s["match"]
        found = F.transform(match_spans(text, pattern), lambda s: F.struct(
            s["start"].alias("start"), F.lit(order[kind]).alias("order"), s["end"].alias("end"),
            F.lit(kind).alias("kind"), value(s).alias("value")))
        return F.filter(found, lambda s: F.length(s["value"]) >= least)

    kinds = BASE_KINDS | {kind: (pattern, 1) for kind, pattern in ISSUED_KINDS.items()}
    order = {kind: i for i, kind in enumerate(kinds)}
    found = F.array_sort(F.concat(*[of(kind, *rule) for kind, rule in kinds.items()]))
    return F.transform(found, lambda s: s.dropFields("order"))


def secrets(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    example_owners: int = 3,
) -> DataFrame:
    """One row per document: ``id_col`` and ``secrets``, its candidates with their spread.

    ``secrets`` is array<struct<start, end, kind, owners, repositories, live>> in the order
    of the text; ``live`` is false from ``example_owners`` owners on. A null text has no
    secrets; null owners together count as one owner, null repositories as one
    repository. Rows that are equal in id and text are counted once and each get
    the same result. The values themselves are not returned.
    """
    version = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    found = written(docs.select(
        F.col(id_col).alias("id"), version.alias("version"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.transform(candidates(F.col(text_col)), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.xxhash64(s["value"]).alias("hash"))).alias("secrets"),
    ))
    each = (
        found.where(F.size("secrets") > 0)
        .select("id", "version", "owner", "repository", F.explode("secrets").alias("secret"))
        .select("id", "version", "owner", "repository", "secret.*")
    )
    # Distinct triples first: the rows of a value that everybody has are spread over all tasks.
    spread = written(
        each.select("hash", "owner", "repository").distinct()
        .groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )
    places = written(each.drop("owner", "repository").distinct())
    judged = (
        places.join(spread, "hash").withColumn("live", F.col("owners") < example_owners)
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", "owners", "repositories", "live"))).alias("secrets"))
    )
    same = found["id"].eqNullSafe(judged["id"]) & (found["version"] == judged["version"])
    none = F.array().cast("array<struct<start:bigint,end:bigint,kind:string,owners:bigint,repositories:bigint,live:boolean>>")
    return found.join(judged, same, "left").select(
        found["id"].alias(id_col), F.coalesce(judged["secrets"], none).alias("secrets"))


def secret_digest(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts per base kind, the hash of the base spans, and all spans, live ones marked again as ``live``."""
    order = F.create_map(*[F.lit(x) for i, kind in enumerate([*BASE_KINDS, *ISSUED_KINDS, "live"]) for x in (kind, i)])
    sorted_spans = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"))))
    live = F.transform(F.filter("secrets", lambda s: s["live"]), lambda s: s.withField("kind", F.lit("live")))
    rows = found.select(
        id_col, sorted_spans(F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))).alias("base"),
        sorted_spans(F.concat("secrets", live)).alias("all"), F.size(live).cast("bigint").alias("n_live"),
    )
    return rows.select(
        id_col, *[count_of_kind(F.col("base"), kind) for kind in BASE_KINDS],
        F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
        joined_spans(F.col("all")).alias("spans"), "n_live")
