"""Scan every version of every file for secrets, scanning each distinct text once per rule version.

A *blob* is a text identified by its SHA-256 hash. The ledger records which rule versions each blob
has been scanned with and their findings; it stores offsets, never the secrets themselves. Scans are
incremental: later runs scan new blobs with all rules, and existing blobs only with new or changed
rules. Everything runs in Spark SQL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wardline.llm.texts import spread, text_or_empty
from wardline.operators.joins import skew_join
from wardline.storage import make_folder, materialize, materialize_with_aggregate

LEDGER_SCHEMA = "blob binary, scanned array<string>, findings array<struct<rule: string, start: long, end: long>>"
SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
MASK = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule that captures ``group`` from each leftmost, non-overlapping match of a Java regex.

    Matches of ``pattern`` must be non-empty and end where the group ends. A match is discarded if
    the group is shorter than ``min_length``. With ``whole_match``, the span covers the entire match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        definition = f"{'whole ' if self.whole_match else ''}{self.group} {self.min_length} {self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Values assigned to credential-like names, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", ASSIGNMENT_PATTERN, group=2, min_length=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials in widely used, documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY)-----[A-Za-z0-9+/=\s]++-----END \1-----",
    ),
    Rule(
        "service_token",
        r"(?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule(
        "web_token",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[\]]++)(?=@)", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES


class BlobLedger:
    """A ledger of scan results stored in ``folder``, together with the active ``rules``.

    The ledger is append-only and each row is self-contained, so interrupted or concurrent runs
    cause duplicate work at worst.

    Null text is treated as the empty blob. Offsets are zero-based code point indexes, end exclusive.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[Rule] = RULES
    ) -> None:
        make_folder(spark, folder)
        self.spark = spark
        self.folder = folder
        self.rules = rules

    def scan(
        self, versions_df: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``keys`` (e.g. path and revision) and its ``spans``, sorted by start, then rule.

        Each span has a ``kind``, ``start`` and ``end``. All rows are returned, including those with
        null or duplicate keys. Rows without secrets get an empty array.
        """
        hashes_df = _hash_versions(versions_df, keys)
        self._record_unseen(versions_df, hashes_df, keys)
        joined_df = skew_join(hashes_df, self._findings(), "blob", "left")
        return joined_df.select(
            "path.*", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
        )

    def redact(
        self,
        versions_df: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        mask: str = MASK,
    ) -> DataFrame:
        """Return all rows and columns, replacing each contiguous range of secrets in ``text`` with ``mask``."""
        self.update(versions_df, keys)
        # The path hash acts as the salt that distributes the rows of a hot blob.
        keyed_df = versions_df.select(
            struct("*").alias("row"),
            _content_hash().alias("blob"),
            xxhash64(*keys).alias("path"),
        )
        joined_df = skew_join(keyed_df, self._findings(), "blob", "left")
        text = when(isnull("spans"), col("row.text")).otherwise(
            _redact_spans(col("row.text"), col("spans"), mask)
        )
        return joined_df.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def update(self, versions_df: DataFrame, keys: Sequence[str] = ("doc_id",)) -> int:
        """Scan and record the (blob, rule version) pairs missing from the ledger, and return their count."""
        return self._record_unseen(versions_df, _hash_versions(versions_df, keys), keys)

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def _record_unseen(
        self, versions_df: DataFrame, hashes_df: DataFrame, keys: Sequence[str]
    ) -> int:
        """Find pending scans from the hashes alone, then scan one representative row per pending blob."""
        blobs_df = hashes_df.groupBy("blob").agg(
            F.min(xxhash64("path")).alias("carrier")
        )
        scanned_df = (
            self._entries()
            .groupBy("blob")
            .agg(flatten(collect_list("scanned")).alias("seen"))
        )
        missing_rules = array_except(self._versions(), coalesce("seen", array())).alias(
            "due"
        )
        pending_df = (
            blobs_df.join(scanned_df, "blob", "left")
            .select("blob", "carrier", missing_rules)
            .filter(size("due") > 0)
        )
        pending_df, num_pairs = materialize_with_aggregate(
            pending_df, F.sum(size("due"))
        )
        if num_pairs:
            texts_df = versions_df.select(
                _content_hash().alias("blob"),
                xxhash64(struct(*keys)).alias("carrier"),
                text_or_empty().alias("text"),
            )
            _scan_blobs(
                spread(texts_df).join(pending_df, ["blob", "carrier"]), self.rules
            ).write.parquet(self.folder, mode="append")
        return num_pairs or 0

    def _findings(self) -> DataFrame:
        """Return the ``spans`` of each ``blob`` with findings from active rules, materialized because they are few."""
        findings_df = self._entries().select("blob", inline("findings"))
        active_df = findings_df.withColumn(
            "rule", array_position(self._versions(), col("rule"))
        ).filter("rule > 0")
        kinds = lit([rule.kind for rule in self.rules])
        spans = transform(
            sort_array(collect_set(struct("start", "rule", "end"))),
            lambda span: struct(
                element_at(kinds, span["rule"].cast("int")), span["start"], span["end"]
            ),
        )
        return materialize(
            active_df.groupBy("blob").agg(spans.cast(SPANS_TYPE).alias("spans"))
        )

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])


def _content_hash() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _hash_versions(versions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        versions_df.select(struct(*keys).alias("path"), _content_hash().alias("blob"))
    )


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each text with its ``due`` rules and return ledger rows. A running sum makes the offsets absolute."""
    matches_by_rule = [
        when(array_contains("due", rule.version), _find_matches(col("text"), rule))
        for rule in rules
    ]
    matches_df = blobs_df.select(
        "blob", "due", inline_outer(flatten(array_compact(array(*matches_by_rule))))
    )
    # Deduplicate the matches, since duplicate input rows are each scanned.
    matches_df = matches_df.repartition("blob").distinct()
    end = F.sum("advance").over(Window.partitionBy("blob", "rule").orderBy("number"))
    spans_df = matches_df.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    findings = collect_list(when(col("counts"), struct("rule", "start", "end")))
    return spans_df.groupBy("blob", col("due").alias("scanned")).agg(
        findings.alias("findings")
    )


def _find_matches(text: Column, rule: Rule) -> Column:
    """Return each match's span length and end offset relative to the previous match's end, or null if none.

    Spark has no function that returns all match positions, so they are derived from the gaps that
    ``split`` returns.
    """
    pattern = lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            (length(part["gap"]) + length(part["whole"])).alias("advance"),
            length(part["whole" if rule.whole_match else "secret"]).alias("length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    matches = F.filter(parts, lambda part: part["whole"].isNotNull())
    return when(text.rlike(rule.pattern), transform(matches, to_match_struct))


def _redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace the spans in ``text`` with ``mask``, merging overlapping and adjacent spans.

    With starts and ends sorted independently, uncovered text lies between an end and the next start.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    gap_ends = array_append(spans["start"], length(text).cast("long"))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    unmasked = F.filter(
        gaps,
        lambda gap, index: (gap["length"] > 0) | (index == 0) | (index == size(spans)),
    )
    return array_join(
        transform(
            unmasked, lambda gap: substring(text, gap["start"] + 1, gap["length"])
        ),
        mask,
    )
