"""Secret scanning with a ledger of file contents already scanned.

Every version of every path is addressed by the SHA-256 of its content (its
blob). The ledger, a Parquet table, records for each blob and rule version what
was found, so a later run scans only contents or rule versions it has not seen,
however many paths or versions share them. Findings are then joined back to
every path that holds the content.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocase.llm.arrays import slices

FINDINGS = "blob binary, rule string, version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern, the group that must have ``least`` characters, and lower-case words of which a match holds one."""

    name: str
    version: int
    pattern: str
    group: int
    least: int
    hints: tuple[str, ...] = ()

    def spans(self, text: str, compiled: re.Pattern) -> list[dict]:
        return [
            {"start": m.start(), "end": m.end()}
            for m in compiled.finditer(text)
            if m.end(self.group) - m.start(self.group) >= self.least
        ]


# Assigned passwords and the like, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        1,
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        ("passw", "secret", "token", "api"),
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)

# Secrets with a public form of their own: key files, tokens of services, signed web tokens, passwords in addresses.
# Each pattern can only start where a word or marker does, so long texts take linear time.
FORM_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----", 0, 1, ("private key",)),
    Rule("github", 1, r"(?<![A-Za-z0-9_])(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,})", 0, 1, ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "github_pat_")),
    Rule("slack", 1, r"(?<![A-Za-z0-9])xox[abeoprs]-[A-Za-z0-9-]+", 0, 20, ("xox",)),
    Rule("google", 1, r"(?<![A-Za-z0-9_-])AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])", 0, 1, ("aiza",)),
    Rule("stripe", 1, r"(?<![A-Za-z0-9_])[rs]k_live_[A-Za-z0-9]+", 0, 24, ("k_live_",)),
    Rule("jwt", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.([A-Za-z0-9_-]+)", 1, 20, ("eyj",)),
    Rule("address", 1, r"(?<=://)[^\s/:@]*+:([^\s/@]++)@", 1, 3, ("://",)),
)

RULES = BASE_RULES + FORM_RULES


def _ledger(spark, folder: str) -> DataFrame:
    """The ledger's findings; an absent ledger is an empty one."""
    try:
        return spark.read.schema(FINDINGS).parquet(f"{folder}/findings")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FINDINGS)


def _scan(rules: tuple[Rule, ...]):
    def run(batches):
        compiled = {r.name: (r, re.compile(r.pattern)) for r in rules}
        for batch in batches:
            for part in slices(batch, 1):
                out = []
                for blob, text, missing in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    lower = text.lower()
                    for name in missing:
                        rule, pattern = compiled[name]
                        hit = not rule.hints or any(h in lower for h in rule.hints)
                        out.append((blob, name, rule.version, rule.spans(text, pattern) if hit else []))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([x[0] for x in out], pa.binary()),
                        pa.array([x[1] for x in out], pa.string()),
                        pa.array([x[2] for x in out], pa.int32()),
                        pa.array([x[3] for x in out], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                    ],
                    names=["blob", "rule", "version", "spans"],
                )

    return run


def scan_versions(versions: DataFrame, path: str, content: str, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(path, blob, spans) for each row of ``versions``; spans are (start, rule, end) in code points, by start, then rule order.

    Scans what the ledger in folder ``ledger`` lacks and appends the findings to
    it. A null content is an empty one; a null path is a path like any other.
    Rows that repeat come back as often as they came. An interrupted run leaves
    complete findings only, which the next run reuses; findings appended twice
    by runs at the same time count once.
    """
    spark = versions.sparkSession
    names = [r.name for r in rules]
    text = F.coalesce(F.col(f"`{content}`").cast("string"), F.lit(""))
    rows = versions.select(F.col(f"`{path}`").alias("path"), text.alias("text"))
    blob = F.unhex(F.sha2(F.col("text"), 256))
    listing = rows.select("path", blob.alias("blob"))

    current = F.lit(False)
    for r in rules:
        current = current | ((F.col("rule") == r.name) & (F.col("version") == r.version))
    seen = _ledger(spark, ledger).where(current).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    # One holder of each blob is read again for its text; only these texts move.
    missing = F.array_except(F.array(*map(F.lit, names)), F.coalesce("seen", F.array().cast("array<string>")))
    todo = (
        listing.groupBy("blob")
        .agg(F.min("path").alias("holder"))
        .join(seen, "blob", "left")
        .select("blob", "holder", missing.alias("missing"))
        .where(F.size("missing") > 0)
    )
    texts = rows.withColumn("_blob", blob).join(
        todo.hint("shuffle_hash"), F.col("path").eqNullSafe(F.col("holder")) & (F.col("_blob") == F.col("blob"))
    )
    found = texts.select("blob", "text", "missing").mapInArrow(_scan(rules), FINDINGS)
    found.write.mode("append").option("compression", "zstd").parquet(f"{ledger}/findings")

    order = F.array(*map(F.lit, names))
    each = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.array_position(order, F.col("rule")).alias("rank"), s["end"].alias("end")))
    findings = (
        _ledger(spark, ledger)
        .where(current & (F.size("spans") > 0))
        .groupBy("blob")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list(each)))).alias("found"))
    )
    named = F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:int,rank:bigint,end:int>>")),
        lambda s: F.struct(s["start"].alias("start"), F.element_at(order, s["rank"].cast("int")).alias("rule"), s["end"].alias("end")),
    )
    return listing.join(findings, "blob", "left").select("path", "blob", named.alias("spans"))
