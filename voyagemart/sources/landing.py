"""Landing CSV ingest: raw file lines to typed voyage rows, with whole-file quarantine.

Input rows are ``(file_name, batch_id, line_no, line)``; line 1 of a file is its header. The
parse follows the CSV reader defaults the voyage files are written for:

* a trailing carriage return is dropped and blank lines are skipped;
* fields split on commas outside double quotes; a quoted field loses its quotes and a doubled
  quote inside it is one quote;
* columns bind by header name (case matters), extra columns are ignored and short lines are
  padded with NULLs;
* a whole field equal to a missing-value token is NULL; other text is kept exactly.

A file is rejected whole when its header lacks a required name, when a line has more fields
than the header, or when a measure is not a decimal number. No file is ever gathered into one
task: headers (one row per file) are joined to the lines, each file's first faulty line comes
from a partial aggregation, and that verdict is joined back. Both per-file tables are
broadcast when their row count is within the limit and shuffle-joined otherwise, where
adaptive execution splits the lines of a very large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voyagemart.config import MEASURE_COLUMNS, MISSING_TOKENS, VOYAGE_COLUMNS
from voyagemart.operators.ordering import bounded_broadcast
from voyagemart.session import reliable_checkpoint

# One field after its leading comma: a quoted field (doubled quotes inside) that ends at a comma
# or the line's end, else everything up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
_DECIMAL = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"

OUTPUT_COLUMNS: tuple[str, ...] = ("file_name", "line_no", *VOYAGE_COLUMNS)
QUARANTINE_SCHEMA = "file_name string, batch_id bigint, reason string, missing_columns array<string>, first_bad_line bigint"


def unquote(field: Column) -> Column:
    """A quoted field without its quotes, a doubled quote inside it as one quote."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(text: Column) -> Column:
    """Raw CSV fields of one line as ``array<string>``; quoted fields keep their quotes.

    A comma is put in front of the line so that every field, the first included, is matched as
    "comma, then field" in one left-to-right scan.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)


def _null_token(value: Column) -> Column:
    return F.when(value.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every input line with its parse and its file's verdict.

    Adds ``_kind`` ('header', 'blank' or 'data'), the voyage columns as text (tokens nulled),
    ``_too_many`` and ``_bad_number`` per data line, and per file ``_missing`` (absent required
    names, in canonical order) and ``_first_bad`` (struct of the first faulty line).

    Each line is split once and only the ten bound fields are unquoted; the parsed lines are
    materialised, so the per-file verdict and the output read them instead of parsing again.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    df = lines.select("file_name", "batch_id", "line_no", text.alias("_text"))
    required = F.array(*[F.lit(c) for c in VOYAGE_COLUMNS])
    headers = df.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_hfile"), F.transform(split_fields(F.col("_text")), unquote).alias("_header")
    )
    headers = headers.withColumn(
        "_missing", F.filter(required, lambda x: ~F.coalesce(F.array_contains(F.col("_header"), x), F.lit(False)))
    )
    headers = bounded_broadcast(headers)
    kind = F.when(F.col("line_no") == 1, "header").when(F.trim("_text") == "", "blank").otherwise("data")
    df = df.withColumn("_kind", kind).join(headers, F.col("file_name") == F.col("_hfile"), "left").drop("_hfile")
    df = df.withColumn("_fields", F.when(F.col("_kind") == "data", split_fields(F.col("_text"))))
    raw = {}
    for c in VOYAGE_COLUMNS:
        pos = F.array_position(F.col("_header"), F.lit(c))
        raw[f"_raw_{c}"] = F.when(pos > 0, F.get(F.col("_fields"), (pos - 1).cast("int")))
    # Staged projections: each step reads the previous step's columns, so no expression is
    # copied into its consumers and the generated code stays small.
    df = df.withColumns({**raw, "_n_fields": F.size("_fields")})
    df = df.withColumns({f"_uq_{c}": unquote(F.col(f"_raw_{c}")) for c in VOYAGE_COLUMNS})
    df = df.withColumns({c: _null_token(F.col(f"_uq_{c}")) for c in VOYAGE_COLUMNS})
    bad_number = F.lit(False)
    for c in MEASURE_COLUMNS:
        bad_number = bad_number | (F.col(c).isNotNull() & ~F.col(c).rlike(_DECIMAL))
    df = df.withColumns(
        {
            "_too_many": (F.col("_kind") == "data") & (F.col("_n_fields") > F.size("_header")),
            "_bad_number": (F.col("_kind") == "data") & bad_number,
        }
    )
    parsed = reliable_checkpoint(
        df.select("file_name", "batch_id", "line_no", "_kind", "_missing", *VOYAGE_COLUMNS, "_too_many", "_bad_number")
    )
    fault = F.struct(F.col("line_no").alias("line_no"), F.col("_too_many").alias("too_many"))
    verdicts = bounded_broadcast(
        parsed.where(F.col("_too_many") | F.col("_bad_number"))
        .groupBy(F.col("file_name").alias("_vfile"))
        .agg(F.min(fault).alias("_first_bad"))
    )
    return parsed.join(verdicts, F.col("file_name") == F.col("_vfile"), "left").drop("_vfile")


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Typed voyage rows of the accepted files, one per data line."""
    return accepted_rows(parse_lines(lines))


def accepted_rows(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed voyage rows of ``parse_lines``' accepted files, with the columns in ``keep`` as well."""
    ok = (F.col("_kind") == "data") & (F.size("_missing") == 0) & F.col("_first_bad").isNull()
    typed = {c: F.col(c).cast("double") for c in MEASURE_COLUMNS}
    return parsed.where(ok).withColumns(typed).select(*OUTPUT_COLUMNS, *keep)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """One row per rejected file: batch, reason, missing names and first faulty line."""
    return rejected_files(parse_lines(lines))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Quarantine rows of ``parse_lines``' rejected files."""
    p = parsed.where(F.col("_kind") == "header")
    missing = F.size("_missing") > 0
    reason = (
        F.when(missing, "missing_column")
        .when(F.col("_first_bad.too_many"), "too_many_fields")
        .otherwise("bad_number")
    )
    rejected = p.where(missing | F.col("_first_bad").isNotNull())
    return rejected.select(
        "file_name",
        "batch_id",
        reason.alias("reason"),
        F.col("_missing").alias("missing_columns"),
        F.when(missing, F.lit(None).cast("long")).otherwise(F.col("_first_bad.line_no")).alias("first_bad_line"),
    )


def store_lines(lines: DataFrame, rows_path: str, quarantine_path: str) -> DataFrame:
    """Write the accepted voyage rows and the rejected files to Parquet tables, from one parse;
    returns the rows as stored."""
    parsed = parse_lines(lines)
    rejected_files(parsed).write.parquet(quarantine_path)
    rows = accepted_rows(parsed)
    rows.write.parquet(rows_path)
    return lines.sparkSession.read.schema(rows.schema).parquet(rows_path)


def read_csv_lines(spark: SparkSession, paths: str | list[str], batch_id: int | None = None) -> DataFrame:
    """Read delivered CSV files as ``(file_name, batch_id, line_no, line)`` rows.

    A large file is read by several tasks, a block each. A line's number is its place in its block
    after the lines of all earlier blocks, which one row per block is enough to count. Lines end
    with a line feed only; an empty file has no lines. The result feeds ``ingest_lines`` and
    ``quarantine_lines``.
    """
    # Rows of a block are consecutive in their task, so this id orders and counts them. It is
    # stored with the lines, as another read may cut the files into other blocks.
    lines = reliable_checkpoint(
        spark.read.text(paths, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value").alias("line"),
        )
    )
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    numbered = lines.join(bounded_broadcast(blocks.drop("_lines")), ["file_name", "_block"])
    return numbered.select(
        "file_name",
        F.lit(batch_id).cast("long").alias("batch_id"),
        (F.col("_row") - F.col("_first") + F.col("_before") + 1).alias("line_no"),
        "line",
    )
