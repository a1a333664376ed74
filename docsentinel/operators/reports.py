"""Breakdown reports over scored documents.

Reports read a *weighted prediction* table: one row per group of identical
prediction rows, with ``n_rows`` (rows in the group), ``n_fraud`` (rows
predicted fraud) and ``sum_prob`` (summed probability) next to the grouping
attributes.  A row-level prediction table converts with ``as_weighted``.

``weighted_predictions`` builds the table without materialising the
row-level join: scores are summed per document id before the join and truth
rows are counted per (id, attributes), so a document uploaded millions of
times reaches the join as one row and the join's fan-out becomes a product
of counts.  The result equals the row-level join exactly.

In these reports ``label`` is the model's prediction, so a "fraud rate" is
the model's flag rate per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from docsentinel.functions.numeric import ratio_half_up


def as_weighted(predictions: DataFrame, label: str = "label", probability: str = "probability") -> DataFrame:
    """Row-level predictions as weighted rows (one row each)."""
    return (predictions
            .withColumn("n_rows", F.lit(1).cast("long"))
            .withColumn("n_fraud", (F.col(label) == 1).cast("long"))
            .withColumn("sum_prob", F.col(probability).cast("double")))


def score_summary_by_id(scored: DataFrame, id_col: str = "id") -> DataFrame:
    """Per document id: rows, rows predicted fraud and summed probability."""
    return (scored.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("label") == 1).alias("n_fraud"),
                 F.sum("probability").alias("sum_prob")))


def weighted_predictions(scored: DataFrame, truth: DataFrame, dims: Sequence[str],
                         required: Sequence[str] | None = None) -> DataFrame:
    """Weighted inner join of scored rows and truth rows on exactly equal id.

    ``required`` attributes (default: all of ``dims``) must be non-null; the
    filter is applied to the truth side before the join.
    """
    dims = list(dims)
    required = dims if required is None else list(required)
    cond = F.col("id").isNotNull()
    for d in required:
        cond = cond & F.col(d).isNotNull()
    multiplicity = truth.where(cond).groupBy("id", *dims).agg(F.count(F.lit(1)).alias("mult"))
    summary = score_summary_by_id(scored.where(F.col("id").isNotNull()))
    joined = summary.join(multiplicity, "id", "inner")
    return joined.select(
        *dims,
        (F.col("n_rows") * F.col("mult")).alias("n_rows"),
        (F.col("n_fraud") * F.col("mult")).alias("n_fraud"),
        (F.col("sum_prob") * F.col("mult")).alias("sum_prob"))


def _totals(weighted: DataFrame, dims: Sequence[str]) -> DataFrame:
    return (weighted.groupBy(*dims)
            .agg(F.sum("n_rows").alias("_total"), F.sum("n_fraud").alias("_frauds"),
                 F.sum("sum_prob").alias("_sum_prob")))


def fraud_rate_by(weighted: DataFrame, dim: str, total_name: str = "total_docs",
                  total_first: bool = False) -> DataFrame:
    """Per non-null ``dim`` value: frauds, non-frauds, total and the rate to 4 places.

    Ordered by rate descending, then by the group value.
    """
    t = _totals(weighted.where(F.col(dim).isNotNull()), [dim])
    frauds = F.col("_frauds").alias("frauds")
    non_frauds = (F.col("_total") - F.col("_frauds")).alias("non_frauds")
    total = F.col("_total").alias(total_name)
    rate = ratio_half_up("_frauds", "_total", 4).alias("fraud_rate")
    cols = [total, frauds, non_frauds] if total_first else [frauds, non_frauds, total]
    return t.select(dim, *cols, rate).orderBy(F.desc("fraud_rate"), F.asc(dim))


def top_segments(weighted: DataFrame, dims: Sequence[str] = ("ethnicity", "class", "eye_color"),
                 k: int = 10) -> DataFrame:
    """The ``k`` largest groups with all ``dims`` non-null; ties broken by the keys."""
    dims = list(dims)
    cond = F.lit(True)
    for d in dims:
        cond = cond & F.col(d).isNotNull()
    t = _totals(weighted.where(cond), dims)
    out = t.select(*dims, F.col("_total").alias("total"), F.col("_frauds").alias("frauds"),
                   (F.col("_total") - F.col("_frauds")).alias("non_frauds"),
                   F.round(F.col("_sum_prob") / F.col("_total"), 4).alias("avg_prob"))
    return out.orderBy(F.desc("total"), *[F.asc(d) for d in dims]).limit(k)


def predicted_label_counts(weighted: DataFrame) -> DataFrame:
    """Rows per predicted label present, fraud (1) first."""
    t = weighted.agg(F.sum("n_fraud").alias("fraud"),
                     (F.sum("n_rows") - F.sum("n_fraud")).alias("genuine"))
    out = t.select(F.explode(F.array(
        F.struct(F.lit(1).alias("label"), F.col("fraud").alias("doc_count")),
        F.struct(F.lit(0).alias("label"), F.col("genuine").alias("doc_count")))).alias("r"))
    return (out.select("r.label", "r.doc_count").where(F.col("doc_count") > 0)
            .orderBy(F.desc("label")))


def scored_with_truth_summary(scored: DataFrame, truth: DataFrame, dim: str,
                              default: dict | None = None) -> DataFrame:
    """Scored rows left-joined to truth rows, summarised per ``dim`` value.

    Every scored row pairs with each truth row of equal id; a row with none
    counts once with ``dim`` taken from ``default`` (null if absent).
    Returns ``dim, n_rows, sum_prob``.
    """
    default = default or {}
    summary = scored.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum("probability").alias("s"))
    mult = (truth.where(F.col("id").isNotNull()).groupBy("id", dim)
            .agg(F.count(F.lit(1)).alias("mult")))
    joined = summary.join(mult, "id", "left")
    value = F.col(dim)
    if dim in default:
        value = F.coalesce(value, F.lit(default[dim]))
    m = F.coalesce(F.col("mult"), F.lit(1))
    return (joined.select(value.alias(dim), (F.col("n") * m).alias("n_rows"),
                          (F.col("s") * m).alias("sum_prob"))
            .groupBy(dim).agg(F.sum("n_rows").alias("n_rows"), F.sum("sum_prob").alias("sum_prob")))


def mean_score_by_label(scored: DataFrame, truth: DataFrame) -> DataFrame:
    """Mean probability per true label; unmatched or unparsed labels count as 0."""
    s = scored_with_truth_summary(scored, truth, "label", default={"label": 0})
    return s.select(F.col("label").cast("int").alias("label"),
                    (F.col("sum_prob") / F.col("n_rows")).alias("avg_prediction"))


def mean_score_by_pattern(scored: DataFrame, truth: DataFrame) -> DataFrame:
    """Mean probability and row count per fraud pattern; unmatched rows form the null group."""
    s = scored_with_truth_summary(scored, truth, "fraudpattern")
    return s.select("fraudpattern", (F.col("sum_prob") / F.col("n_rows")).alias("avg_prediction"),
                    F.col("n_rows").cast("long").alias("n_rows"))


def high_risk(scored: DataFrame, score: str = "probability", threshold: float = 0.9) -> DataFrame:
    """Rows scoring strictly above ``threshold``; NaN never qualifies."""
    s = F.col(score)
    return scored.where((s > F.lit(threshold)) & ~F.isnan(s))


def high_risk_documents(scored: DataFrame, truth: DataFrame, threshold: float = 0.9) -> DataFrame:
    """High-scoring rows with their id and true label (0 when unmatched or unparsed).

    The filter runs before the join, so only high-risk rows are shuffled.
    """
    risky = high_risk(scored, threshold=threshold).select("id", "probability")
    t = truth.where(F.col("id").isNotNull()).select("id", F.col("label").alias("_label"))
    joined = risky.join(t, "id", "left")
    return joined.select("id", F.coalesce("_label", F.lit(0)).cast("int").alias("label"), "probability")


def label_distribution(truth: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label value, null as its own group."""
    return truth.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
