"""Multi-section report files: section bounds, labels and field extraction.

A report file is stored as one row per line (``file_name``, ``line_no``,
``line``). Each file holds a sales section under a fixed header, usually a
product summary that is discarded, then a stock section under its own
header. The bounds are found with one hash aggregate per file (longs only,
so partial aggregation copes with a file that holds a large share of all
lines); every line is then labelled through a join with those bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.functions.text import WHITESPACE_CODE_POINTS, header_name, null_if_missing, strip_ws
from loomledger.operators.ordering import number_rows
from loomledger.session import materialize

# Column names of the sales section, in header order.
SALES_FIELDS = ("index", "date", "months", "customer", "style", "sku", "size", "pcs", "rate", "gross_amt")
# Column names the stock section is expected to carry (its header decides the order).
STOCK_FIELDS = ("customer", "date", "months", "style", "sku", "pcs", "rate", "gross_amt", "stock")

_DATE_LIKE = r"^\d+-\d+-\d+$"
# Packs a header line number with a column position, of at most a million, in one long.
_POS_BASE = 1 << 20
_CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

BOUNDS_COLUMNS = ("file_name", "part1_end", "part2_start", "part2_end", "part3_header", "part3_start", "total_lines")


def read_report_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Report files below ``folder`` as (file_name, line_no, line); names are paths relative to it.

    Spark reads a large file in splits, on many executors. Each split's lines
    are stored with their place in it; the lines of the splits before give a
    split its first number. Lines may end in LF, CRLF or CR, the last one in
    nothing. One count per split reaches the Spark driver.
    """
    text = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).text(folder)
    stored = materialize(text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    splits = stored.groupBy("path", "split").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("split")) - F.col("lines")
    starts = materialize(splits.select("path", "split", (before - F.col("first")).alias("shift")))
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toUri().getPath()
    # Spark gives paths as URIs; in them a plus sign stands for itself.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    name = F.substring_index(path, f"{root.rstrip('/')}/", -1)
    return stored.join(starts, ["path", "split"]).select(
        name.alias("file_name"), (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _bare_fields(line: Column) -> Column:
    """Fields of a stripped line cut at every comma, quotes ignored."""
    return F.split(strip_ws(line), ",", -1)


def csv_struct(line: Column, width: int) -> Column:
    """The first ``width`` fields of a line parsed as CSV (double quotes, doubled inside): c0, c1, ..."""
    return F.from_csv(line, ", ".join(f"c{i} string" for i in range(width)), _CSV_OPTIONS)


def _header_fields(line: Column) -> Column:
    """All fields of a header line, however many, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*+)'), 1)
    return F.transform(fields, lambda f: F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"'))


def section_bounds(lines: DataFrame) -> DataFrame:
    """One row per file with the 0-based bounds of its three sections.

    The stock header is the first line with at least 10 bare fields, field 1
    exactly ``CUSTOMER``, field 2 exactly ``DATE`` and ``Stock`` in the last.
    The sales section ends before the first data line (before that header)
    whose field 1 is not blank, not ``DATE`` and not a date; otherwise just
    before the header. A file without a stock header fails the job.

    The same pass finds where each stock column sits in the header
    (``_pos_<name>``, 0-based after the leading row number, -1 if absent):
    only header lines are parsed as CSV, and each position is packed with
    its line number so that ``min`` keeps the first header's. Each line is
    split once in a projection; the per-file aggregate reads only longs and
    flags, so it is a code-generated hash aggregate with map-side partial
    results.
    """
    split = lines.select("file_name", "line_no", "line", _bare_fields(F.col("line")).alias("_f"))
    fields = F.col("_f")
    n = F.size(fields)
    f1 = F.get(fields, 1)
    flagged = split.select(
        "file_name", "line_no", "line",
        ((n >= 10) & (f1 == "CUSTOMER") & (F.get(fields, 2) == "DATE")
         & F.element_at(fields, -1).contains("Stock")).alias("_is_header"),
        strip_ws(f1).alias("_f1"), n.alias("_n"),
    )
    names = F.transform(F.slice(_header_fields(F.col("line")), F.lit(2), F.greatest(F.col("_n"), F.lit(1))), header_name)
    with_names = flagged.withColumn("_names", F.when(F.col("_is_header"), names))
    f1s = F.col("_f1")
    ends_sales = (F.col("line_no") > 0) & (F.col("_n") >= 10) & (f1s != "") & (f1s != "DATE") & ~f1s.rlike(_DATE_LIKE)
    packed = {name: F.col("line_no") * _POS_BASE + F.array_position(F.col("_names"), name) for name in STOCK_FIELDS}
    per_file = with_names.groupBy("file_name").agg(
        F.min(F.when(F.col("_is_header"), F.col("line_no"))).alias("_hdr"),
        F.min(F.when(ends_sales, F.col("line_no"))).alias("_brk"),
        F.count(F.lit(1)).alias("total_lines"),
        *[F.min(p).alias(f"_packed_{name}") for name, p in packed.items()],
    )
    header = F.col("_hdr")
    checked = F.when(header.isNull(), F.raise_error(F.concat(F.lit("no stock header in report file "), F.col("file_name")))).otherwise(header)
    part1_end = F.when(F.col("_brk") < checked, F.col("_brk") - 1).otherwise(checked - 1)
    return per_file.select(
        "file_name",
        part1_end.cast("long").alias("part1_end"),
        (part1_end + 1).cast("long").alias("part2_start"),
        (checked - 1).cast("long").alias("part2_end"),
        checked.cast("long").alias("part3_header"),
        (checked + 1).cast("long").alias("part3_start"),
        F.col("total_lines").cast("long"),
        *[(F.pmod(F.col(f"_packed_{name}"), F.lit(_POS_BASE)) - 1).cast("int").alias(f"_pos_{name}")
          for name in STOCK_FIELDS],
    )


def file_bounds(lines: DataFrame) -> DataFrame:
    """Bounds per file, plus ``file_rank`` and where each stock column sits; files are numbered in path order.

    Stored, so that Spark knows its size when it plans joins with the lines.
    """
    return materialize(number_rows(section_bounds(lines), [F.col("file_name").asc()], "file_rank", start=0))


def section_of(line_no: Column | None = None) -> Column:
    """Section label of a line, given the bound columns of its file."""
    n = line_no if line_no is not None else F.col("line_no")
    return (
        F.when(n == 0, "sales_header")
        .when(n <= F.col("part1_end"), "sales")
        .when(n <= F.col("part2_end"), "summary")
        .when(n == F.col("part3_header"), "stock_header")
        .otherwise("stock")
    )


def labelled_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's bounds, its ``section`` and ``row_ord``.

    ``row_ord`` packs (file number, line_no) into one long that sorts like
    (file_name, line_no), so later keep-first and id steps aggregate and
    sort a single long. The bounds are one row per file; Spark broadcasts
    them while they are small, and splits the partition of a file that holds
    a large share of the lines when they are not.
    """
    return (lines.join(file_bounds(lines), "file_name")
            .withColumn("section", section_of())
            .withColumn("row_ord", F.shiftleft(F.col("file_rank"), 32) + F.col("line_no")))


def _not_blank(line: Column) -> Column:
    return strip_ws(line) != ""


def sales_rows(labelled: DataFrame, keep_line: bool = False) -> DataFrame:
    """Sales lines as the ten text columns of the sales header, by position."""
    rows = labelled.where((F.col("section") == "sales") & _not_blank(F.col("line")))
    rows = rows.withColumn("_csv", csv_struct(F.col("line"), len(SALES_FIELDS)))
    cols = [null_if_missing(F.col(f"_csv.c{i}")).alias(name) for i, name in enumerate(SALES_FIELDS)]
    extra = [F.col("line")] if keep_line else []
    return rows.select("file_name", "line_no", "row_ord", *cols, *extra)


def stock_rows(labelled: DataFrame, keep_line: bool = False) -> DataFrame:
    """Stock lines bound by name to the file's own stock header.

    The header's first field is a row number, so the first field of every
    stock line is dropped and the rest bind to the header names in order.
    """
    rows = labelled.where((F.col("section") == "stock") & _not_blank(F.col("line")))
    # Lines are parsed as far as the last column that any header places.
    last = labelled.agg(F.max(F.greatest(*(f"_pos_{n}" for n in STOCK_FIELDS)))).first()[0]
    width = 2 + max(0, last or 0)
    rows = (rows.withColumn("_csv", csv_struct(F.col("line"), width))
            .withColumn("_fields", F.array(*(F.col(f"_csv.c{i}") for i in range(1, width)))))
    extra = ["line"] if keep_line else []
    bound = rows.select("file_name", "line_no", "row_ord", *extra,
                        *[F.get(F.col("_fields"), F.col(f"_pos_{n}")).alias(n) for n in STOCK_FIELDS])
    return bound.select("file_name", "line_no", "row_ord", *[null_if_missing(n).alias(n) for n in STOCK_FIELDS], *extra)


def section_boundaries(lines: DataFrame) -> DataFrame:
    """Public bounds table: one row per report file."""
    return section_bounds(lines).select(*BOUNDS_COLUMNS)


def extract_report(lines: DataFrame) -> DataFrame:
    """Every line with its section label."""
    return labelled_lines(lines).select("file_name", "line_no", "section")


def extract_sales(lines: DataFrame) -> DataFrame:
    """The sales section of every report file as ten text columns."""
    return sales_rows(labelled_lines(lines)).drop("row_ord")


def extract_stock(lines: DataFrame) -> DataFrame:
    """The stock section of every report file, bound by its own header."""
    return stock_rows(labelled_lines(lines)).drop("row_ord")


def _looks_like_sale() -> Column:
    """True for a line whose field 1 is a date."""
    return strip_ws(F.get(F.split(F.col("line"), ",", -1), 1)).rlike(_DATE_LIKE)


def lost_sales_rows(labelled: DataFrame) -> DataFrame:
    """Sales lines that went to the summary because a stray line ended the sales section early, as sales columns."""
    lost = labelled.where((F.col("section") == "summary") & _looks_like_sale())
    return sales_rows(lost.withColumn("section", F.lit("sales")))


def section_discards(lines: DataFrame) -> DataFrame:
    """Per file: lines dropped as product summary, and how many look like sales.

    A summary line whose field 1 is a date is a sales line lost because a
    stray line ended the sales section early.
    """
    labelled = labelled_lines(lines)
    is_summary = F.col("section") == "summary"
    first = F.when(is_summary & (F.col("line_no") == F.col("part2_start")), F.col("line"))
    return labelled.groupBy("file_name").agg(
        F.count_if(is_summary).cast("long").alias("discarded_lines"),
        F.count_if(is_summary & _looks_like_sale()).cast("long").alias("sales_like_lines"),
        F.try_element_at(F.collect_list(first), F.lit(1)).alias("first_discarded"),
    ).select("file_name", "discarded_lines", "sales_like_lines",
             F.when(F.col("discarded_lines") > 0, F.col("first_discarded")).alias("first_discarded"))


# Reference SQL (DuckDB) over report_lines, as tests of the functions above.
_WS_SQL = " || ".join(f"chr({c})" for c in WHITESPACE_CODE_POINTS)

SECTION_BOUNDARIES_SQL = f"""
WITH f AS (SELECT file_name, line_no, string_split(trim(line, {_WS_SQL}), ',') AS fl FROM report_lines),
g AS (SELECT file_name, line_no, len(fl) AS n, fl[2] AS f1, fl[3] AS f2, fl[-1] AS last_field,
             trim(fl[2], {_WS_SQL}) AS f1s FROM f),
a AS (SELECT file_name,
             min(line_no) FILTER (WHERE n >= 10 AND f1 = 'CUSTOMER' AND f2 = 'DATE' AND contains(last_field, 'Stock')) AS hdr,
             min(line_no) FILTER (WHERE line_no > 0 AND n >= 10 AND f1s <> '' AND f1s <> 'DATE'
                                  AND NOT regexp_full_match(f1s, '[0-9]+-[0-9]+-[0-9]+')) AS brk,
             count(*) AS total_lines
      FROM g GROUP BY file_name)
SELECT file_name, CASE WHEN brk < hdr THEN brk - 1 ELSE hdr - 1 END AS part1_end,
       CASE WHEN brk < hdr THEN brk ELSE hdr END AS part2_start, hdr - 1 AS part2_end, hdr AS part3_header,
       hdr + 1 AS part3_start, total_lines
FROM a
"""

SECTION_DISCARDS_SQL = f"""
WITH b AS ({SECTION_BOUNDARIES_SQL}),
s AS (SELECT l.file_name, l.line_no, l.line, b.part2_start,
             l.line_no > b.part1_end AND l.line_no <= b.part2_end AND l.line_no > 0 AS is_summary
      FROM report_lines AS l JOIN b ON l.file_name = b.file_name)
SELECT file_name, count(*) FILTER (WHERE is_summary) AS discarded_lines,
       count(*) FILTER (WHERE is_summary AND regexp_full_match(trim(string_split(line, ',')[2], {_WS_SQL}),
                                                               '[0-9]+-[0-9]+-[0-9]+')) AS sales_like_lines,
       min(line) FILTER (WHERE is_summary AND line_no = part2_start) AS first_discarded
FROM s GROUP BY file_name
"""

EXTRACT_REPORT_SQL = f"""
WITH b AS ({SECTION_BOUNDARIES_SQL})
SELECT l.file_name, l.line_no,
       CASE WHEN l.line_no = 0 THEN 'sales_header' WHEN l.line_no <= b.part1_end THEN 'sales'
            WHEN l.line_no <= b.part2_end THEN 'summary' WHEN l.line_no = b.part3_header THEN 'stock_header'
            ELSE 'stock' END AS section
FROM report_lines AS l JOIN b ON l.file_name = b.file_name
"""
