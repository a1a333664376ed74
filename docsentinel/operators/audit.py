"""Audits of the raw exports: row counts, nulls, duplicates, value profiles.

Each audit is one aggregation per table, unioned, so a whole audit is a single
Spark job rather than one action per number.  Counts that would otherwise
need a row-level join (rows after labelling) are computed from per-id counts
of both sides, which keeps payloads out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from docsentinel.functions.flags import birth_year, parse_fraud_flag
from docsentinel.functions.ids import clean_id, image_id, strip_ws


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def stage_row_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """``stage, n_rows`` for each named table."""
    return _union_all([df.agg(F.count(F.lit(1)).alias("n_rows"))
                       .select(F.lit(name).alias("stage"), "n_rows")
                       for name, df in stages.items()])


def null_counts(df: DataFrame, stage: str, columns: Sequence[str]) -> DataFrame:
    """``stage, column_name, n_null`` for the chosen columns of one table."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns])
    return agg.select(F.lit(stage).alias("stage"), F.explode(pairs).alias("p")).select(
        "stage", "p.column_name", "p.n_null")


def null_audit(stages: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Null counts of chosen columns at each stage, as one table."""
    return _union_all([null_counts(df, name, cols) for name, (df, cols) in stages.items()])


def duplicate_keys(df: DataFrame, key: Column, table_name: str) -> DataFrame:
    """Keys on two or more rows, with row count and distinct whole-row count.

    Pass the narrowest exact form of a row (a digest for a large payload, one
    vector for many feature columns).  Two aggregations: rows are first
    counted per (key, whole row), which spreads a key holding many different
    rows over the cluster and collapses exact repeats map-side; the second
    level then sums per key.
    """
    whole = F.struct(*[F.col(c) for c in df.columns])
    per_row = (df.select(key.alias("id"), whole.alias("_row")).where(F.col("id").isNotNull())
               .groupBy("id", "_row").agg(F.count(F.lit(1)).alias("_n")))
    return (per_row.groupBy("id").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
            .where(F.col("n_rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), "id", "n_rows", "n_distinct_rows"))


def labelled_image_count(images: DataFrame, truth: DataFrame,
                         count_expr: Column | None = None) -> DataFrame:
    """Rows the image labelling join yields, without performing it.

    Each image row yields max(1, truth rows with its id).  ``count_expr``
    restricts the count to image rows where it holds.
    """
    cond = F.lit(True) if count_expr is None else count_expr
    per_id = (images.select(image_id("name").alias("id"), cond.alias("_c"))
              .groupBy("id").agg(F.count_if("_c").alias("n")))
    matches = truth.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("m"))
    joined = per_id.join(matches, "id", "left")
    return joined.agg(F.coalesce(F.sum(F.col("n") * F.greatest(F.coalesce("m", F.lit(0)), F.lit(1))),
                                 F.lit(0)).cast("long").alias("n"))


def flag_text_counts(idlabel: DataFrame) -> DataFrame:
    """Rows per distinct raw fraud-flag text with its parsed value."""
    return (idlabel.groupBy("isfraud").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("isfraud", parse_fraud_flag("isfraud").alias("label"), "n_rows"))


def fraud_definition_crosstab(idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """Rows per (export, parsed flag, pattern present) combination."""
    lab = idlabel.select(F.lit(True).alias("in_label_export"),
                         parse_fraud_flag("isfraud").alias("parsed_flag"),
                         F.col("fraudpattern").isNotNull().alias("has_pattern"))
    meta = idmeta.select(F.lit(False).alias("in_label_export"),
                         F.lit(None).cast("int").alias("parsed_flag"),
                         F.lit(False).alias("has_pattern"))
    return (lab.unionByName(meta).groupBy("in_label_export", "parsed_flag", "has_pattern")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def attribute_profile(tables: Mapping[str, DataFrame],
                      columns: Sequence[str] = ("ethnicity", "class", "eye_color")) -> DataFrame:
    """Every distinct raw value of each attribute per source, with a normalised form."""
    frames = []
    for source, df in tables.items():
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("p")).select("p.column_name", "p.value")
        frames.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
                      .select(F.lit(source).alias("source"), "column_name", "value",
                              F.lower(strip_ws("value")).alias("norm_value"), "n_rows"))
    return _union_all(frames)


def image_name_ids(images: DataFrame) -> DataFrame:
    """Distinct non-null file names with their document id and row count."""
    return (images.where(F.col("name").isNotNull()).groupBy("name")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select("name", image_id("name").alias("id"), "n_rows"))


def truth_id_forms(idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """Distinct raw truth ids with their cleaned form and row counts per export."""
    ids = (idlabel.select(F.col("id").alias("raw_id"), F.lit(1).alias("l"), F.lit(0).alias("m"))
           .unionByName(idmeta.select(F.col("id").alias("raw_id"), F.lit(0).alias("l"), F.lit(1).alias("m"))))
    return (ids.where(F.col("raw_id").isNotNull()).groupBy("raw_id")
            .agg(F.sum("l").cast("long").alias("n_label"), F.sum("m").cast("long").alias("n_meta"))
            .select("raw_id", clean_id("raw_id").alias("clean_id"), "n_label", "n_meta"))


def truth_conflicts(idlabel: DataFrame, idmeta: DataFrame) -> DataFrame:
    """Cleaned ids listed in both exports, with row counts and distinct label patterns.

    Patterns are made distinct per id before they are gathered, so a list
    holds each distinct text once however many rows carry it.
    """
    lab = idlabel.select(clean_id("id").alias("id"), "fraudpattern").where(F.col("id").isNotNull())
    counts = lab.groupBy("id").agg(F.count(F.lit(1)).alias("n_label"))
    patterns = (lab.where(F.col("fraudpattern").isNotNull()).select("id", "fraudpattern").distinct()
                .groupBy("id").agg(F.sort_array(F.collect_list("fraudpattern")).alias("patterns")))
    meta = (idmeta.select(clean_id("id").alias("id")).where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("n_meta")))
    both = counts.join(meta, "id", "inner").join(patterns, "id", "left")
    return both.select("id", "n_label", "n_meta",
                       F.coalesce("patterns", F.array().cast("array<string>")).alias("patterns"))


def birth_years(tables: Sequence[DataFrame]) -> DataFrame:
    """Rows per distinct birthday text across the exports, with the parsed year."""
    texts = _union_all([df.select("birthday") for df in tables])
    return (texts.groupBy("birthday").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("birthday", birth_year("birthday").alias("birth_year"), "n_rows"))


def resubmissions(images: DataFrame) -> DataFrame:
    """Documents uploaded more than once: uploads, distinct payloads and capture span.

    Payloads are compared by SHA-256 digest, so the shuffle moves 64
    characters per row instead of whole images.
    """
    rows = images.where(F.col("name").isNotNull()).select(
        image_id("name").alias("id"), F.sha2("imageData", 256).alias("digest"), "captured_at")
    return (rows.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_uploads"),
                 F.count_distinct("digest").alias("n_distinct_payloads"),
                 F.min("captured_at").alias("first_capture"),
                 F.max("captured_at").alias("last_capture"))
            .where(F.col("n_uploads") >= 2))


def upload_bursts(images: DataFrame, window: str = "1 hour", min_uploads: int = 2) -> DataFrame:
    """Documents uploaded at least ``min_uploads`` times within one capture window.

    A plain aggregation over (document, window), combined map-side, so a
    document uploaded throughout the year spreads over many groups.
    Payloads are compared by digest.
    """
    rows = (images.where(F.col("name").isNotNull() & F.col("captured_at").isNotNull())
            .select(image_id("name").alias("id"), F.window("captured_at", window).alias("w"),
                    F.sha2("imageData", 256).alias("digest")))
    return (rows.groupBy("id", "w")
            .agg(F.count(F.lit(1)).alias("n_uploads"), F.count_distinct("digest").alias("n_distinct_payloads"))
            .where(F.col("n_uploads") >= min_uploads)
            .select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_uploads", "n_distinct_payloads"))


def upload_sessions(images: DataFrame, gap_seconds: int = 1800, slice_seconds: int = 3600,
                    min_uploads: int = 2) -> DataFrame:
    """Sessions of uploads of one document, split wherever captures are more than a gap apart.

    A window over all uploads of a document would put a document uploaded
    millions of times into one task.  Instead sessions are first found
    inside (document, time slice) windows; then, per document, a window over
    the slice summaries (one row per non-empty slice) links a slice's first
    session to the previous slice's last session when the gap between them
    is small enough.  Sessions with at least ``min_uploads`` uploads are
    returned with their span and distinct payload count.
    """
    gap = gap_seconds * 1_000_000
    rows = (images.where(F.col("name").isNotNull() & F.col("captured_at").isNotNull())
            .select(image_id("name").alias("id"), F.unix_micros("captured_at").alias("t"),
                    F.sha2("imageData", 256).alias("digest"))
            .withColumn("s", F.floor(F.col("t") / F.lit(slice_seconds * 1_000_000)).cast("long")))
    in_slice = Window.partitionBy("id", "s").orderBy("t", "digest")
    prev_t = F.lag("t").over(in_slice)
    rows = rows.withColumn("_new", (prev_t.isNull() | (F.col("t") - prev_t > F.lit(gap))).cast("int"))
    rows = rows.withColumn("local", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    slices = rows.groupBy("id", "s").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"),
                                         F.max("local").alias("n_local"))
    by_slice = Window.partitionBy("id").orderBy("s")
    prev_last, prev_n, prev_s = (F.lag(c).over(by_slice) for c in ("last_t", "n_local", "s"))
    linked = F.coalesce(F.col("first_t") - prev_last <= F.lit(gap), F.lit(False))
    slices = slices.select("id", "s", "n_local", linked.alias("linked"), prev_n.alias("prev_n"),
                           prev_s.alias("prev_s"))
    # Identity of each slice's first session: its own, the previous slice's
    # last session, or (through single-session slices) an earlier one.
    head = ~F.col("linked") | (F.col("prev_n") > 1)
    own = F.when(~F.col("linked"), F.struct(F.col("s").alias("a"), F.lit(1).cast("long").alias("k"))).otherwise(
        F.struct(F.col("prev_s").alias("a"), F.col("prev_n").cast("long").alias("k")))
    first_session = F.last(F.when(head, own), ignorenulls=True).over(
        by_slice.rowsBetween(Window.unboundedPreceding, 0))
    firsts = slices.select("id", "s", first_session.alias("first_session"))
    tagged = rows.join(firsts, ["id", "s"])
    session = F.when(F.col("local") == 1, F.col("first_session")).otherwise(
        F.struct(F.col("s").alias("a"), F.col("local").cast("long").alias("k")))
    per_session = (tagged.withColumn("session", session).groupBy("id", "session")
                   .agg(F.count(F.lit(1)).alias("n_uploads"), F.min("t").alias("t0"), F.max("t").alias("t1"),
                        F.count_distinct("digest").alias("n_distinct_payloads")))
    return (per_session.where(F.col("n_uploads") >= min_uploads)
            .select("id", F.timestamp_micros("t0").alias("session_start"),
                    F.timestamp_micros("t1").alias("session_end"), "n_uploads", "n_distinct_payloads"))


def approx_distinct_documents(images: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact upload count and HyperLogLog++ estimate of distinct document ids."""
    return images.agg(F.count(F.lit(1)).alias("n_images"),
                      F.approx_count_distinct(image_id("name"), rsd).alias("approx_distinct_ids"))
