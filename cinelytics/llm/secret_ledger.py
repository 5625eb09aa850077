"""Finding secrets in texts, each version of a text scanned once per version of the rules.

A ledger names every text by its SHA-256 digest and keeps what each version
of the rules found in it.  A new run scans only the texts that the ledger
does not have under the current rules and joins the findings back to every
path that holds the text.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.llm.text import read_table
from cinelytics.session import fresh_work_dir, path_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more are findings."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


#: Credentials assigned to a name, cloud access keys and long hexadecimal runs, in the order that breaks ties.
#: The hint is a cheaper pattern that every text with a finding matches.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 18, r"AKIA[A-Z0-9]{14}"),
    Rule("hex", r"[0-9a-f]{16,}", 0, 16, r"[0-9a-f]{16}"),
)
#: To be raised whenever RULES change, so that every text is scanned anew.
RULES_VERSION = 1

LEDGER = "blob string, rules_version int, findings array<struct<start:int,rule:int,kind:string,end:int>>"


def _pieces(text: Column, order: int, rule: Rule) -> Column:
    """The rule's matches in turn: length of the text before each one, its own length, and whether it is a finding."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else hits
    matches = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"), judged.alias("judged"))
    lengths = F.transform(
        matches,
        lambda x, nth: F.struct(
            F.lit(order).alias("rule"),
            nth.alias("nth"),
            F.char_length(x["gap"]).alias("gap"),
            F.coalesce(F.char_length(x["hit"]), F.lit(0)).alias("hit"),
            (F.coalesce(F.char_length(x["judged"]), F.lit(0)) >= rule.least).alias("found"),
        ),
    )
    none = F.expr("cast(array() as array<struct<rule:int,nth:int,gap:int,hit:int,found:boolean>>)")
    return F.when(F.regexp_like(text, F.lit(rule.hint)), lengths).otherwise(none)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows: findings in each text of ``versions`` that ``ledger`` lacks under the current rules.

    ``versions`` has a ``text`` column; a null text counts as empty.  Equal texts are
    scanned once.  Append the result to the ledger.
    """
    blobs = versions.select(F.coalesce("text", F.lit("")).alias("text")).select(F.sha2("text", 256).alias("blob"), "text")
    if ledger is not None:
        known = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob")
        blobs = blobs.join(known, "blob", "left_anti")
    pieces = F.concat(*(_pieces(F.col("text"), i, r) for i, r in enumerate(RULES)))
    each = blobs.dropDuplicates(["blob"]).select("blob", F.explode_outer(pieces).alias("piece")).select("blob", "piece.*")
    # A match ends where all lengths up to its own add up to.
    end = F.sum(F.col("gap") + F.col("hit")).over(W.partitionBy("blob", "rule").orderBy("nth")).cast("int")
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in RULES)), F.col("rule") + 1)
    finding = F.struct((F.col("end") - F.col("hit")).alias("start"), "rule", kind.alias("kind"), "end")
    return (
        each.withColumn("end", end)
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(F.when(F.col("found"), finding))).alias("findings"))
        .select("blob", F.lit(RULES_VERSION).alias("rules_version"), "findings")
    )


def update_ledger(versions: DataFrame, path: str) -> DataFrame:
    """Scan the texts of ``versions`` that the ledger stored at ``path`` lacks, add them to it, and return all of it.

    The ledger is created where there is none.  Each of its rows holds by itself, so a run that
    breaks off leaves a right ledger; a text that two runs scan at once is returned once.
    """
    spark = versions.sparkSession
    known = spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else None
    scan_unseen(versions, known).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER).parquet(path).dropDuplicates(["blob", "rules_version"])


def findings_by_path(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Findings for each row of ``versions`` (``doc_id``, ``text``), read from the ledger.

    Returns ``doc_id``, the number of findings of each kind (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` (digest of ``spans``) and ``spans``: ``kind:start:end``, in
    characters, end exclusive, by start and then in the order of the rules, joined by commas.
    Repeated rows each give a row.
    """
    paths = versions.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    current = ledger.where(F.col("rules_version") == RULES_VERSION).select("blob", "findings")
    spans = F.array_join(
        F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ","
    )

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (
        paths.join(current, "blob", "left")
        .select("doc_id", *(number(r.kind) for r in RULES), spans.alias("spans"))
        .select("doc_id", *(f"n_{r.kind}" for r in RULES), F.sha2("spans", 256).alias("base_sha256"), "spans")
    )


def secrets_by_document(spark: SparkSession, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets in all ``documents`` of ``folder``.

    With ``ledger_dir``, the ledger kept there spares the texts that earlier runs scanned;
    otherwise it begins empty, in the cluster's shared folder.
    """
    docs = read_table(spark, folder, "documents")
    return findings_by_path(docs, update_ledger(docs, ledger_dir or fresh_work_dir(spark, "secret-ledger")))
