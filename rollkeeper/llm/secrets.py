"""Find credentials in texts, scanning each distinct text once per rule version.

Every historical version of a path is content-addressed by the SHA-256 of its
text (a blob).  A ledger table remembers which blob was scanned under which
rule version, and what was found.  A run scans only the pairs the ledger
lacks, appends them, and joins the findings back to every path that carries
the blob.  So copies cost nothing, a repeated run scans nothing, and a changed
rule rescans under its new version only.

All steps are built-in expressions.  Match positions come from splitting the
text at the rule's pattern: the gaps and the matches alternate, and their
lengths add up to the offsets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollkeeper import storage


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates, leftmost first and without overlap;
    candidates whose ``measured`` group (0: the whole match) is shorter than
    ``min_chars`` are dropped.  ``hint`` is a cheaper pattern every text with a
    finding matches.  Change ``version`` whenever a field changes."""
    kind: str
    version: int
    pattern: str
    measured: int
    min_chars: int
    hint: str

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", 1, r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
)

SPANS = "array<struct<start:long,end:long,kind:string>>"
LEDGER_SCHEMA = f"blob string, rule string, spans {SPANS}"


def rule_spans(text: Column, rule: Rule) -> Column:
    """Array of (start, end, kind) in code points, end exclusive, by start."""
    # A run of a single character class can carry its minimum length in the pattern: shorter runs hold no match.
    pattern = rule.pattern if rule.measured else f"{rule.pattern[:-1]}{{{_least_repeats(rule)},}}"
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.measured)).alias("value"))
    steps = F.transform(F.filter(pairs, lambda p: p["hit"].isNotNull()), lambda p: F.struct(
        F.char_length(p["gap"]).cast("long").alias("gap"), F.char_length(p["hit"]).cast("long").alias("hit"),
        (F.char_length(p["value"]) >= rule.min_chars).alias("kept")))
    none = F.array().cast(SPANS)
    walked = F.aggregate(steps, F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans")), lambda acc, s: F.struct(
        (acc["at"] + s["gap"] + s["hit"]).alias("at"),
        F.when(s["kept"], F.concat(acc["spans"], F.array(F.struct(
            (acc["at"] + s["gap"]).alias("start"), (acc["at"] + s["gap"] + s["hit"]).alias("end"),
            F.lit(rule.kind).alias("kind"))))).otherwise(acc["spans"]).alias("spans")))["spans"]
    return F.when(text.rlike(rule.hint), walked).otherwise(none)


def _least_repeats(rule: Rule) -> int:
    literal = rule.pattern.index("[")
    return rule.min_chars - literal


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``blobs`` (blob, text, unseen = array of rule keys): one ledger row per unseen pair."""
    found = F.array(*[F.struct(F.lit(r.key).alias("rule"), F.when(F.array_contains("unseen", r.key),
                                                                 rule_spans(F.col("text"), r)).alias("spans")) for r in rules])
    return (blobs.select("blob", F.explode(found).alias("f")).select("blob", "f.rule", "f.spans")
            .where(F.col("spans").isNotNull()))


def scan_versions(versions: DataFrame, ledger_path: str, path_cols: list[str], text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``versions``: one row per version of a path.  Returns ``path_cols``,
    ``blob`` and ``spans`` (start, end, kind; by start, then rule order) for every row.

    Null text counts as empty and has no spans.  Repeated rows come back
    repeated.  ``ledger_path`` is created on first use; a run that stops before
    its append leaves the ledger as it was, so it can simply be run again."""
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    hashed = versions.select(*path_cols, F.sha2(text, 256).alias("blob"), text.alias("text"))
    keys = F.array(*[F.lit(r.key) for r in rules])
    # A blob's text is fetched from one of its rows: the one with the smallest row hash.
    row_key = F.xxhash64(*path_cols).alias("row_key")
    blobs = hashed.select("blob", row_key).groupBy("blob").agg(F.min("row_key").alias("row_key"))
    if storage.exists(spark, ledger_path):
        seen = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path).where(F.col("rule").isin([r.key for r in rules]))
                .groupBy("blob").agg(F.collect_set("rule").alias("seen")))
        blobs = (blobs.join(seen, "blob", "left")
                 .select("blob", "row_key", F.array_except(keys, F.coalesce("seen", F.array().cast("array<string>"))).alias("unseen"))
                 .where(F.size("unseen") > 0))
    else:
        blobs = blobs.withColumn("unseen", keys)
    texts = hashed.select("blob", row_key, "text").join(blobs, ["blob", "row_key"])
    scan_blobs(texts, rules).write.mode("append").parquet(ledger_path)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.kind), F.lit(i))])
    hits = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
            .where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
            .dropDuplicates(["blob", "rule"])
            .groupBy("blob").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    ranked = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], order[s["kind"]].alias("rank"), s["end"], s["kind"])))
    hits = hits.select("blob", F.transform(ranked, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"))
    return (hashed.select(*path_cols, "blob").join(hits, "blob", "left")
            .select(*path_cols, "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")))


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mask``; overlapping spans are masked as one."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("out"))
    walked = F.aggregate(spans, state, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.array(
            text.substr((acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")), F.lit(mask))))
        .otherwise(acc["out"]).alias("out")))
    rest = text.substr((walked["at"] + 1).cast("int"), F.char_length(text))
    return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(walked["out"], ""), rest))
