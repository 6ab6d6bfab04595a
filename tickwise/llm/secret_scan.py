"""Find secrets in texts, scanning no text twice.

A ledger holds the spans found in every version of a text ever scanned, under the version's content
address, and which rules it was scanned by. A run scans only texts and rules that the ledger lacks together, then
joins all findings back to every document with that text. Everything is DataFrame expressions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tickwise.session import materialize, work_path


@dataclass(frozen=True)
class Rule:
    """Matches of a Java regular expression, leftmost first and not overlapping. Those whose ``group`` has fewer than ``fewest`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    fewest: int = 0

    @property
    def version(self) -> str:
        """Changes with the rule, so that texts are scanned again by a rule that changed."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]


#: Assigned passwords, access key ids and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Formats that are secrets wherever they stand: private keys, code host tokens and signed web tokens.
RULES = BASE_RULES + (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
SPANS = "array<struct<start:int,end:int,version:string>>"
#: Findings are laid out in so many copies, so that the documents that share one text meet them in as many tasks.
SPREAD = 32


def address(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def find_spans(text: str, rule: Rule) -> Column:
    """The spans of ``rule`` in a text column, in code points. The texts between the matches give their places."""
    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("secret"))

    def add(found: Column, one: Column) -> Column:
        start = found.at + one["gap"]
        span = F.struct(start.alias("start"), (start + one["match"]).alias("end"), F.lit(rule.version).alias("version"))
        kept = F.when(one["secret"] >= rule.fewest, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct((start + F.coalesce(one["match"], F.lit(0))).alias("at"), F.concat(found.spans, kept).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.when(F.col(text).rlike(rule.pattern), F.aggregate(lengths, nothing, add, lambda found: found.spans)).otherwise(F.array().cast(SPANS))


def _read_ledger(spark, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def update_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger at ``path`` lacks of the texts of ``docs``, append it, and return the ledger.

    A row of the ledger is one scan of one text: its ``blob`` (content address), the ``versions`` of the rules it was scanned
    by, and their ``spans``. A run that was cut off leaves whole rows or none, and the next one scans the rest.
    """
    spark = docs.sparkSession
    texts = docs.select(address(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    ledger = _read_ledger(spark, path)
    every = F.array(*[F.lit(r.version) for r in rules])
    if ledger is None:
        unseen = texts.withColumn("versions", every)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("versions"))).alias("seen"))
        lacking = F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))
        # Addresses alone meet the ledger; only texts that lack a rule are read and moved.
        todo = (texts.select("blob").distinct().join(seen, "blob", "left").select("blob", lacking.alias("versions"))
                .where(F.size("versions") > 0))
        unseen = texts.join(materialize(todo, work_path(spark, "unscanned_texts")), "blob")
    spans = [F.when(F.array_contains("versions", rule.version), find_spans("text", rule)).otherwise(F.array().cast(SPANS)) for rule in rules]
    scanned = unseen.dropDuplicates(["blob"]).select("blob", "versions", F.concat(*spans).alias("spans"))
    scanned.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def find_secrets(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, an array of ``start``, ``place`` (of the rule in ``rules``), ``end``
    and ``kind``, sorted in this order. Places in the text are in code points, ``end`` is exclusive.

    Texts that the ledger at ``path`` does not know yet are scanned first. Null and empty texts have no spans; repeated rows each get
    theirs; other columns are ignored.
    """
    ledger = update_ledger(docs, path, rules)
    versions, kinds = F.array(*[F.lit(r.version) for r in rules]), F.array(*[F.lit(r.kind) for r in rules])
    current = F.filter("spans", lambda s: F.array_contains(versions, s.version))
    place = lambda s: F.array_position(versions, s.version).cast("int")
    named = F.transform(current, lambda s: F.struct(s.start.alias("start"), place(s).alias("place"), s.end.alias("end"), F.element_at(kinds, place(s)).alias("kind")))
    findings = (ledger.select("blob", named.alias("spans")).where(F.size("spans") > 0)
                .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
                .select("blob", "spans", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("copy")))
    paths = docs.select("doc_id", address(F.col("text")).alias("blob"), F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int").alias("copy"))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    return paths.join(findings, ["blob", "copy"], "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
