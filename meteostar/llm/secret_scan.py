"""Secrets in a corpus that changes over time: every text is scanned once per rule version.

Texts are content-addressed: a blob is a distinct text, known by its SHA-256, however many paths or
historical versions carry it. A ledger records which rule versions have seen which blob and what they
found. A run scans only the pairs of blob and rule version that the ledger lacks, appends to it, and
joins the findings back to all paths. All work is done by built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteostar.workspace import run_folder


@dataclass(frozen=True)
class Rule:
    """Matches of pattern whose group `value` has at least `least` characters are secrets.

    Matches are leftmost and don't overlap; one that is too short still uses up its characters.
    `hint` is a cheap test that every text with a match passes.
    """

    kind: str
    version: int
    pattern: str
    value: int
    least: int
    hint: str

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


KEYWORDS = "[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]"
RULES = (
    Rule("assign", 1, rf"""({KEYWORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
         r"""(?:[Dd]|[Tt]|[Nn]|[Yy])["']?\x20*[:=]"""),
    Rule("access", 1, "AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    Rule("hex", 1, "[0-9a-f]+", 0, 24, "[0-9a-f]{24}"),
)
SPANS = "array<struct<start: int, end: int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive, in code points) of the rule's secrets in the text, in order.

    The text between matches comes from splitting at the pattern, the matches from extracting it, and
    positions are the running sum of both lengths.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    values = F.regexp_extract_all(text, pattern, rule.value) if rule.value else F.regexp_extract_all(text, pattern, 0)
    matches = F.regexp_extract_all(text, pattern, 0)
    parts = F.arrays_zip(between.alias("gap"), F.transform(matches, F.length).alias("size"), F.transform(values, F.length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.least, F.concat(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, start, step, lambda state: state["found"])
    return F.when(text.rlike(rule.hint), found).otherwise(F.array().cast(SPANS))


class Ledger:
    """What has been scanned, as a Parquet table in `folder` with rows (blob, rules, findings)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def entries(self) -> DataFrame:
        schema = f"blob string, findings map<string, {SPANS}>"
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):  # nothing scanned yet
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.folder)

    def scan(self, texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> None:
        """Scan the rows (blob, text) for all rules that have not seen the blob yet."""
        known = self.entries().groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list(F.map_keys("findings")))).alias("seen"))
        todo = F.filter(F.array(*[F.lit(r.key) for r in rules]), lambda k: ~F.array_contains(F.coalesce("seen", F.array().cast("array<string>")), k))
        unseen = (texts.dropDuplicates(["blob"]).join(known, "blob", "left").withColumn("todo", todo).filter(F.size("todo") > 0))
        found = F.array(*[
            F.struct(F.lit(r.key).alias("key"), F.when(F.array_contains("todo", r.key), spans(F.col("text"), r)).alias("value"))
            for r in rules])
        unseen.select("blob", F.map_from_entries(F.filter(found, lambda e: e["value"].isNotNull())).alias("findings")).write.mode(
            "append").parquet(self.folder)


def secrets(
    spark: SparkSession, docs: DataFrame, text: str = "text", id_col: str = "doc_id",
    rules: tuple[Rule, ...] = RULES, ledger: Ledger | None = None,
) -> DataFrame:
    """One row per row of docs: doc_id, blob, and per rule kind an array of spans.

    NULL texts count as empty and hold no secrets. Equal texts share one scan; repeated rows each get
    its findings. Without a ledger, a new one is begun. Other columns are ignored.
    """
    ledger = ledger or Ledger(spark, run_folder(spark, "secret_ledger"))
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.sha2(body, 256).alias("blob"), body.alias("text"))
    ledger.scan(rows.select("blob", "text"), rules)
    entries = ledger.entries().groupBy("blob").agg(*[
        F.first(F.col("findings")[r.key], ignorenulls=True).alias(r.kind) for r in rules])
    return rows.select("doc_id", "blob").join(entries, "blob")


def secret_report(spark: SparkSession, docs: DataFrame, ledger: Ledger | None = None) -> DataFrame:
    """Per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans.

    spans lists kind:start:end by start, then in the order of the rules, joined by commas; base_sha256
    is the digest of that list.
    """
    found = secrets(spark, docs, ledger=ledger)

    def named(order: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"], F.lit(order), F.concat_ws(
            ":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")).alias("said")))

    marked = F.array_sort(F.concat(*[named(i, r.kind) for i, r in enumerate(RULES)]))
    listed = F.concat_ws(",", F.transform(marked, lambda m: m["said"]))
    return found.select(
        "doc_id", *[F.size(r.kind).cast("long").alias(f"n_{r.kind}") for r in RULES],
        F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
