"""Headed CSV exports of the ledger, held as one row per text line.

Each file's first line is its header, and fields bind to ledger columns by
header name, so files may order their columns differently. A data line is
split with CSV quoting (a quoted field may hold commas; ``""`` is a quote),
then each field is typed. Lines whose field count differs from the header's,
or whose numbers do not parse, are kept aside with the reason instead of
failing the job. All of it is built-in expressions; the per-file headers
are joined to the lines on the file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import LEDGER_COLUMNS, LEDGER_FIELDS

# A comma followed by one CSV field: a quoted run (doubled quotes inside), if
# there is one, and anything up to the next comma. Lines get a leading comma
# before matching, so every match consumes a comma and no match is empty. The
# possessive quantifiers (*+) make the matcher loop over a quoted run; without
# them it recurses once per character and long fields overflow its stack.
QUOTED_RUN = r'"((?:[^"]|"")*+)"'
CSV_FIELD_PATTERN = r',((?:"(?:[^"]|"")*+")?+[^,]*+)'
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r$", "")


def split_csv_line(line: Column) -> Column:
    """Array of the line's fields, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_PATTERN), 1)
    quoted = f"(?s)^{QUOTED_RUN}(.*)$"
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.rlike(quoted),
            F.concat(F.replace(F.regexp_extract(f, quoted, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, quoted, 2)),
        ).otherwise(f),
    )


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value or null, validity flag) for one field's text.

    Each flag refers to the text once or twice, so a filter on the flags
    stays small when the optimizer pushes it down.
    """
    if isinstance(dtype, T.IntegerType):
        value = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("int"))
        return value, value.isNotNull()
    if isinstance(dtype, T.DoubleType):
        parsed = F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))
        finite = F.abs(parsed) < F.lit(float("inf"))
        return F.when(finite, parsed), F.coalesce(finite, F.lit(False))
    return raw, F.lit(True)


def parse_csv_lines(lines: DataFrame, keep_text: bool = False) -> DataFrame:
    """Every non-empty data line with its typed fields and a ``reason`` that
    is null for accepted lines, ``field_count`` or ``bad_number`` otherwise
    (with the line's text as ``line`` when ``keep_text``)."""
    text = lines.select("file", "line_no", _strip_cr(F.col("line")).alias("text"))
    # One row per file: where each ledger column sits in that file's lines.
    header = split_csv_line(F.col("text"))
    headers = text.filter(F.col("line_no") == 1).select(
        "file",
        F.size(header).alias("n_header"),
        *[F.array_position(header, F.lit(n)).cast("int").alias(f"pos_{n}") for n in LEDGER_COLUMNS],
    )
    # Lines are split before the join, so the split runs once per line even
    # when filters on the typed fields are pushed into the join.
    data = text.filter((F.col("line_no") > 1) & (F.col("text") != "")).select(
        "file", "line_no", F.col("text").alias("line"), split_csv_line(F.col("text")).alias("fields")
    )
    typed, flags = [], []
    for name, dtype in LEDGER_FIELDS:
        pos = F.col(f"pos_{name}")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        value, ok = _typed(raw, dtype)
        typed.append(value.cast(dtype).alias(name))
        flags.append(ok.alias(f"ok_{name}"))
    parsed = data.join(headers, "file").select(
        "file", "line_no", "line", (F.size("fields") == F.col("n_header")).alias("count_ok"), *typed, *flags
    )
    all_ok = F.lit(True)
    for name in LEDGER_COLUMNS:
        all_ok = all_ok & F.col(f"ok_{name}")
    reason = F.when(~F.col("count_ok"), F.lit("field_count")).when(~all_ok, F.lit("bad_number"))
    text_col = ["line"] if keep_text else []
    return parsed.select("file", "line_no", *text_col, *LEDGER_COLUMNS, reason.alias("reason"))


def csv_ingest(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed ledger rows, repeated lines included."""
    return parse_csv_lines(lines).filter(F.col("reason").isNull()).select(*LEDGER_COLUMNS)


def csv_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason, one row per line number."""
    return parse_csv_lines(lines).filter(F.col("reason").isNotNull()).select("file", "line_no", "reason")


def read_csv_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Headed CSV export files from storage, parsed like the export lines.

    Files are read as text lines in parallel (large files are split), so
    the header cannot be found by position; it is the line whose fields
    are exactly the ledger's column names, and it is joined back to the
    file's other lines by file name. A header that a file repeats counts
    once. Returns (accepted ledger rows, rejected lines with ``file``,
    ``line`` and ``reason``); the lines of a file without a header, or with
    headers in different orders, are all rejected with the reason ``header``.
    """
    text = spark.read.text(path).select(
        F.input_file_name().alias("file"), _strip_cr(F.col("value")).alias("line")
    )
    fields = split_csv_line(F.col("line"))
    names = F.array_sort(F.array(*map(F.lit, LEDGER_COLUMNS)))
    is_header = (F.size(fields) == len(LEDGER_COLUMNS)) & (F.array_sort(fields) == names)
    order = F.array_join(fields, ",")
    headers = (
        text.filter(is_header).groupBy("file").agg(F.min(order).alias("line"), F.max(order).alias("other"))
        .filter("line = other").select("file", "line")
    )
    data = text.filter(~is_header)
    # Headers are numbered 1 and data lines 2 so the shared parser tells them
    # apart; rejects keep the line text instead of a number.
    numbered = lambda lines, n: lines.select("file", F.lit(n).cast("bigint").alias("line_no"), "line")
    parsed = parse_csv_lines(numbered(headers, 1).union(numbered(data, 2)), keep_text=True)
    accepted = parsed.filter(F.col("reason").isNull()).select(*LEDGER_COLUMNS)
    rejected = parsed.filter(F.col("reason").isNotNull()).select("file", "line", "reason")
    unbound = data.filter("line <> ''").join(headers.select("file"), "file", "left_anti")
    return accepted, rejected.union(unbound.select("file", "line", F.lit("header").alias("reason")))


# Reference SQL (DuckDB) over a view named txn_csv_lines: the same rules with
# DuckDB's regular expressions and list functions.

def _duck_csv_sql() -> tuple[str, str]:
    split = (
        "list_transform(regexp_extract_all(',' || {t}, '" + r',("(?:[^"]|"")*"|[^,]*)' + "', 1), "
        "lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
        "THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)"
    )
    typed, ok = [], []
    for name, dtype in LEDGER_FIELDS:
        raw = f"CASE WHEN list_position(h.header, '{name}') > 0 THEN d.fields[list_position(h.header, '{name}')] END"
        if isinstance(dtype, T.IntegerType):
            value = f"CASE WHEN regexp_full_match({raw}, '[+-]?[0-9]+') THEN TRY_CAST({raw} AS INTEGER) END"
            typed.append(f"{value} AS {name}")
            ok.append(f"({value}) IS NOT NULL")
        elif isinstance(dtype, T.DoubleType):
            value = (
                f"CASE WHEN regexp_full_match({raw}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({raw} AS DOUBLE) END"
            )
            typed.append(f"CASE WHEN isfinite({value}) THEN {value} END AS {name}")
            ok.append(f"coalesce(isfinite({value}), false)")
        else:
            typed.append(f"{raw} AS {name}")
    base = f"""
WITH text AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS t FROM txn_csv_lines),
h AS (SELECT file, {split.format(t='t')} AS header FROM text WHERE line_no = 1),
d AS (SELECT file, line_no, {split.format(t='t')} AS fields FROM text WHERE line_no > 1 AND t <> ''),
p AS (
  SELECT d.file, d.line_no, {', '.join(typed)},
         CASE WHEN len(d.fields) <> len(h.header) THEN 'field_count'
              WHEN NOT ({' AND '.join(ok)}) THEN 'bad_number' END AS reason
  FROM d JOIN h ON d.file = h.file
)"""
    ingest = base + " SELECT " + ", ".join(n for n, _ in LEDGER_FIELDS) + " FROM p WHERE reason IS NULL"
    rejects = base + " SELECT file, line_no, reason FROM p WHERE reason IS NOT NULL"
    return ingest, rejects


CSV_INGEST_SQL, CSV_REJECTS_SQL = _duck_csv_sql()
