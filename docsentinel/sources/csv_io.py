"""CSV and Parquet sinks and the readers that take their output back.

CSV options are chosen so a round trip keeps values exactly: quotes are
doubled rather than backslash-escaped, surrounding white space is neither
trimmed on write nor on read, field length is unbounded, and nothing is
type-inferred unless asked.  Line breaks inside values need ``multi_line`` on
reading, which reads each file in one task; writing tells whether there are any.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

# On read, an unquoted empty field is a null and a quoted empty field ("")
# is empty text: nulls are written as nothing and empty text as "", and the
# reader's null marker is a control character that a written value never
# equals, so the two stay apart.
NULL_MARKER = "\u0000"

_CSV_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",  # the default cuts microseconds
}


@dataclass(frozen=True)
class Written:
    """What was written: the number of rows, and whether a value holds a line break."""

    rows: int
    multi_line: bool


def write_csv(df: DataFrame, path: str) -> Written:
    """Overwrite ``path`` with ``df`` as header CSV, one part file per partition.

    A null in a table of one column would be a blank line, which is no row to
    any CSV reader, so it raises ``ValueError``.
    """
    texts = [F.col(f"`{f.name}`") for f in df.schema if isinstance(f.dataType, T.StringType)]
    broken = [c.contains("\n") | c.contains("\r") for c in texts]
    seen = Observation()
    observed = df.observe(
        seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.greatest(F.lit(False), F.lit(False), *broken)),
                                                          F.lit(False)).alias("multi_line"),
        (F.count(F.lit(1)) - F.count(F.col(f"`{df.columns[0]}`"))).alias("nulls"))
    observed.write.mode("overwrite").options(**_CSV_COMMON).option("quoteAll", "false").csv(path)
    if len(df.columns) == 1 and seen.get["nulls"]:
        raise ValueError("a CSV file of one column cannot hold nulls; write a second column")
    return Written(seen.get["rows"], seen.get["multi_line"])


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a value in the files spans lines: some line then has an odd number of quotes.

    Looks at single lines in parallel, however large a file is.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_strings(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Header CSV with every column kept as text (padding and leading zeros survive)."""
    return (spark.read.options(**_CSV_COMMON).option("inferSchema", "false")
            .option("nullValue", NULL_MARKER)
            .option("maxCharsPerColumn", "-1").option("multiLine", str(multi_line).lower())
            .csv(path))


def read_images_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Image export as CSV: ``name`` and base64 ``imageData`` of any length."""
    return read_csv_strings(spark, path, multi_line)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from a CSV header (reads one line per file)."""
    return spark.read.options(**_CSV_COMMON).option("inferSchema", "false").csv(path).columns


def read_csv_typed(spark: SparkSession, path: str, types: dict[str, T.DataType] | None = None,
                   default: T.DataType | None = None, multi_line: bool = False) -> DataFrame:
    """Header CSV read with declared types, matched to the header by name.

    Columns named in ``types`` get that type, others ``default`` (string when
    not given).  The schema follows the file's own column order, so files
    with reordered columns read correctly.  Without ``types`` and
    ``default``, types are inferred but ``id`` stays text.
    """
    header = csv_header(spark, path)
    if types is None and default is None:
        inferred = (spark.read.options(**_CSV_COMMON).option("inferSchema", "true")
                    .option("nullValue", NULL_MARKER).option("multiLine", str(multi_line).lower())
                    .option("maxCharsPerColumn", "-1").csv(path))
        types = {f.name: f.dataType for f in inferred.schema.fields}
        types["id"] = T.StringType()
    types = types or {}
    default = default or T.StringType()
    schema = T.StructType([T.StructField(c, types.get(c, default)) for c in header])
    return (spark.read.options(**_CSV_COMMON).schema(schema).option("maxCharsPerColumn", "-1")
            .option("nullValue", NULL_MARKER)
            .option("multiLine", str(multi_line).lower()).option("enforceSchema", "true").csv(path))


def write_wide_features(df: DataFrame, path: str, features: str = "features", prefix: str = "feat_") -> Written:
    """Write a vector column as ``feat_0 .. feat_{d-1}`` columns, other columns first.

    d is the length of the longest vector.  ``df`` is read twice, so it should be
    a stored table.
    """
    dim = max(0, df.agg(F.max(F.size(features))).first()[0] or 0)
    others = [c for c in df.columns if c != features]
    wide = df.select(*others, *[F.col(features)[i].alias(f"{prefix}{i}") for i in range(dim)])
    return write_csv(wide, path)


def read_wide_features(spark: SparkSession, path: str, prefix: str = "feat_",
                       out: str = "features", multi_line: bool = False) -> DataFrame:
    """Read a wide feature CSV back with float features and text ids, as a vector column."""
    header = csv_header(spark, path)
    pattern = re.compile(rf"^{re.escape(prefix)}(\d+)$")
    feats = sorted((int(m.group(1)), c) for c in header if (m := pattern.match(c)))
    types = {c: T.FloatType() for _, c in feats}
    df = read_csv_typed(spark, path, types=types, default=T.StringType(), multi_line=multi_line)
    others = [c for c in header if c not in types]
    vec = F.array(*[F.col(c) for _, c in feats]).cast(T.ArrayType(T.FloatType()))
    return df.select(*others, vec.alias(out))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and continue from the written copy.

    The returned DataFrame has no lineage back to ``df``: later actions read
    the files instead of recomputing, and a lost executor costs a re-read.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
