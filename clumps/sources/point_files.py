"""Point files and labelled-point files: reading, validating and writing text.

Input comes either from a folder of text files (``read_point_folder``) or
from a table of already-read lines with ``file_path, modified_at, line_no,
value`` (a text reader with file metadata, or a landing table). The same
column expressions classify each line as blank, good or bad, so batch and
streaming readers agree line by line.

Re-delivered files: only the version of a path with the greatest
``modified_at`` is current. That version is found with a per-file
aggregate (one small row per file) and joined back, instead of a window
over all lines, because one export file may hold a large share of all
rows and a window would put it in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clumps.functions.numbers import (
    decimal_value,
    is_blank,
    is_not_finite,
    parse_integer,
    parse_number,
    strip_one_cr,
    trim_spaces_tabs,
)
from clumps.session import bounded_broadcast, broadcast_rows, persist, reliable_checkpoint
from clumps.sources.tables import is_finite

# Names of files that Spark's text reader decompresses.
COMPRESSED_NAME = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"


# Memory of one broadcast file path with its version or rank.
FILE_ROW_BYTES = 256


def current_versions(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Rows of the newest version of every file, repeated rows once, in ``tasks`` parts (by default as their size suggests).

    The versions are counted first: unless there are very many files, they
    are broadcast, and the lines of a large file stay where they were read.
    """
    latest = reliable_checkpoint(lines.groupBy("file_path").agg(F.max("modified_at").alias("modified_at")))
    current = lines.join(broadcast_rows(latest, latest.count(), FILE_ROW_BYTES), ["file_path", "modified_at"], "left_semi")
    # Rows equal in (file_path, modified_at, line_no) are copies, so a hash
    # distinct over whole rows removes repeats without a sort. The lines are dealt out first: otherwise every
    # task would look for repeats in all it reads, and hold these lines in memory to find hardly any.
    parts = [] if tasks is None else [tasks]
    return current.repartition(*parts, "file_path", "line_no").distinct()


def classify_point_lines(lines: DataFrame) -> DataFrame:
    """Adds ``kind`` ('blank', 'good', 'bad'), ``reason`` for bad lines, and ``x, y``.

    A good line has at least two comma-separated fields whose first two,
    trimmed of spaces and tabs, are finite decimal numbers; further fields
    are ignored. Reasons: 'too_few_fields' (no comma), 'not_finite' (a field
    spells NaN or an infinity, or a number too large for a double), else 'not_a_number'.

    The work is staged in three projections (fields, numbers, kind) so each
    regular expression runs once per line.
    """
    base = lines.columns
    line = strip_one_cr(F.col("value"))
    staged = lines.select("*", line.alias("_line"))
    fields = F.split(F.col("_line"), ",", -1)
    staged = staged.select(
        *base,
        is_blank(F.col("_line")).alias("_blank"),
        (F.size(fields) >= 2).alias("_two"),
        trim_spaces_tabs(F.get(fields, 0)).alias("_f0"),
        trim_spaces_tabs(F.get(fields, 1)).alias("_f1"),
    )
    staged = staged.select(
        *base, "_blank", "_two", "_f0", "_f1", decimal_value(F.col("_f0")).alias("_x"), decimal_value(F.col("_f1")).alias("_y")
    )
    good = ~F.col("_blank") & F.col("_two") & is_finite(F.col("_x")) & is_finite(F.col("_y"))
    staged = staged.select(*base, "_blank", "_two", "_f0", "_f1", "_x", "_y", good.alias("_good"))
    kind = F.when(F.col("_blank"), "blank").when(F.col("_good"), "good").otherwise("bad")
    reason = (
        F.when(F.col("_blank") | F.col("_good"), F.lit(None).cast("string"))
        .when(~F.col("_two"), "too_few_fields")
        .when(is_not_finite(F.col("_f0")) | is_not_finite(F.col("_f1")), "not_finite")
        .otherwise("not_a_number")
    )
    return staged.select(
        *base,
        kind.alias("kind"),
        reason.alias("reason"),
        F.when(F.col("_good"), F.col("_x")).alias("x"),
        F.when(F.col("_good"), F.col("_y")).alias("y"),
    )


def dense_file_ranks(files: DataFrame) -> DataFrame:
    """Dense 0-based rank of every distinct ``file_path`` in byte order, computed distributed.

    A range-partitioned sort puts the paths in order across partitions; the
    rank is the partition's offset (a count per partition, collected) plus
    the row's position in it. The small ranked table is checkpointed so a
    recomputation can never shift the ranks.
    """
    spark = files.sparkSession
    ordered = files.select("file_path").distinct().orderBy("file_path")
    tagged = reliable_checkpoint(
        ordered.select("file_path", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
    )
    per = sorted(tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("n"), F.min("_m").alias("m0")).collect(), key=lambda r: r["_p"])
    offsets, total = [], 0
    for r in per:
        offsets.append((int(r["_p"]), total, int(r["m0"])))
        total += int(r["n"])
    off = spark.createDataFrame(offsets, "_p int, _off long, _m0 long")
    return tagged.join(F.broadcast(off), "_p").select("file_path", (F.col("_off") + F.col("_m") - F.col("_m0")).alias("file_rank"))


def line_ids(good: DataFrame) -> DataFrame:
    """Stable bigint ids ordered like (file_path, line_no).

    Files are ranked densely by path, and the id packs the file rank above
    the line number. The bit split is chosen from the data so that ids never
    overflow; the same input always gives the same ids, and id order is
    (file_path, line_no) order.
    """
    ranked = dense_file_ranks(good)
    files = ranked.count()
    if files == 0:
        return good.withColumn("point_id", F.lit(None).cast("bigint")).limit(0)
    max_line = good.agg(F.max("line_no")).first()[0]
    line_bits = max(1, int(max_line).bit_length())
    file_bits = max(1, int(files - 1).bit_length())
    if line_bits + file_bits > 63:
        raise ValueError("too many files or lines to pack into 64-bit ids")
    ids = F.shiftleft(F.col("file_rank"), line_bits) + F.col("line_no")
    return good.join(broadcast_rows(ranked, files, FILE_ROW_BYTES), "file_path").withColumn("point_id", ids.cast("bigint")).drop("file_rank")


def good_lines(classified: DataFrame, on_error: str = "drop") -> DataFrame:
    """The points among classified lines.

    ``on_error='drop'`` leaves bad lines out; ``'fail'`` raises when any
    line is bad, as a strict reader does.
    """
    if on_error == "fail":
        bad = classified.filter(F.col("kind") == "bad").select("file_path", "line_no", "reason").limit(1).collect()
        if bad:
            r = bad[0]
            raise ValueError(f"bad point line {r['file_path']}:{r['line_no']} ({r['reason']})")
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    return classified.filter(F.col("kind") == "good").select("file_path", "modified_at", "line_no", "x", "y")


def bad_lines(classified: DataFrame) -> DataFrame:
    """The bad lines among classified lines, with the reason each is bad."""
    return classified.filter(F.col("kind") == "bad").select("file_path", "line_no", "value", "reason")


def refused_files(classified: DataFrame) -> DataFrame:
    """Files with a bad line, with the first one and the reason it is bad: file_path, line_no, value, reason."""
    first = F.min(F.struct("line_no", "value", "reason")).alias("first")
    return classified.filter(F.col("kind") == "bad").groupBy("file_path").agg(first).select("file_path", "first.*")


def point_changes(lines: DataFrame) -> DataFrame:
    """The points that each delivery of a file adds or removes: file_path, modified_at, x, y, change.

    A delivery is compared with the one before it of the same path. Points compare by value, with their number of copies.
    """
    deliveries = lines.select("file_path", "modified_at").distinct()
    following = F.lead("modified_at").over(Window.partitionBy("file_path").orderBy("modified_at"))
    deliveries = deliveries.select("file_path", "modified_at", following.alias("following"))
    good = good_lines(classify_point_lines(lines.distinct()))
    # Adding zero turns -0 into 0.
    counts = good.groupBy("file_path", "modified_at", (F.col("x") + 0.0).alias("x"), (F.col("y") + 0.0).alias("y")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.join(bounded_broadcast(deliveries), ["file_path", "modified_at"])
    # What a delivery holds is added by it, and taken back by the next one.
    signed = F.inline(F.array(F.struct(F.col("modified_at"), F.col("n").alias("change")), F.struct(F.col("following").alias("modified_at"), (-F.col("n")).alias("change"))))
    changes = counts.select("file_path", "x", "y", signed).where("modified_at is not null")
    return changes.groupBy("file_path", "modified_at", "x", "y").agg(F.sum("change").alias("change")).where("change <> 0")


def parse_point_lines(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Good lines of the current file versions as typed points; ``on_error`` as in ``good_lines``."""
    # Cached once: the good-line filter must not be pushed below the
    # classification (it would run every regular expression twice).
    return good_lines(persist(classify_point_lines(current_versions(lines))), on_error)


def with_line_ids(good: DataFrame) -> DataFrame:
    """Typed points with stable ids: point_id, file_path, line_no, x, y."""
    return line_ids(good).select("point_id", "file_path", "line_no", "x", "y")


def read_points(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """Points of the current file versions with stable ids: point_id, file_path, line_no, x, y."""
    return with_line_ids(parse_point_lines(lines, on_error))


def quarantine(lines: DataFrame) -> DataFrame:
    """Every bad line of the current file versions, with the reason it is bad."""
    return bad_lines(classify_point_lines(current_versions(lines)))


def validate_files(lines: DataFrame) -> DataFrame:
    """Per current file: line counts by kind, the first bad line and a strict-read status."""
    versions = lines.groupBy("file_path").agg(F.count_distinct("modified_at").alias("versions"))
    # Several aggregates hold the lines of a task at once, so small parts must not be merged.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    classified = classify_point_lines(current_versions(lines, tasks))
    counts = classified.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count_distinct("line_no").alias("lines"),
        F.sum(F.when(F.col("kind") == "good", 1).otherwise(0)).cast("bigint").alias("good_lines"),
        F.sum(F.when(F.col("kind") == "bad", 1).otherwise(0)).cast("bigint").alias("bad_lines"),
        F.sum(F.when(F.col("kind") == "blank", 1).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.min(F.when(F.col("kind") == "bad", F.col("line_no"))).alias("first_bad_line"),
    )
    return counts.join(versions, "file_path").select(
        "file_path",
        "modified_at",
        "versions",
        "lines",
        "good_lines",
        "bad_lines",
        "blank_lines",
        "first_bad_line",
        F.when(F.col("bad_lines") == 0, "ok").otherwise("fail").alias("status"),
    )


def strict_check(report: DataFrame) -> None:
    """Raise when any file of a validation report would fail a strict read."""
    failing = report.filter(F.col("status") == "fail").select("file_path", "first_bad_line").limit(1).collect()
    if failing:
        r = failing[0]
        raise ValueError(f"point file {r['file_path']} has a bad line at {r['first_bad_line']}")


def late_files(lines: DataFrame, max_delay_days: float = 2.0) -> DataFrame:
    """File versions whose modification time is over ``max_delay_days`` past their date folder."""
    date_txt = F.regexp_extract("file_path", r"landing/points/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    versions = (
        lines.groupBy("file_path", "modified_at")
        .agg(F.count_distinct("line_no").alias("lines"))
        .withColumn("folder_date", F.try_to_timestamp(date_txt, F.lit("yyyy/MM/dd")).cast("date"))
        .filter(F.col("folder_date").isNotNull())
    )
    start = F.col("folder_date").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, F.col("modified_at").cast("timestamp_ntz"))
    delay_hours = micros / F.lit(3_600_000_000.0)
    return versions.select(
        "file_path", "modified_at", "folder_date", delay_hours.alias("delay_hours"), "lines"
    ).filter(F.col("delay_hours") > F.lit(24.0 * max_delay_days))


def read_point_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file below ``path``: file_path, modified_at, line_no, value.

    Files are read with Spark's splittable line reader (only ``\n`` ends a
    line, so carriage returns stay in the value), so a very large file is
    spread over many tasks. Line numbers are rebuilt per input split: the
    lines of the earlier splits of the same file (a small per-split count)
    plus the line's position within its split, taken from the scan order.

    The line reader hides a leading byte-order mark. A file longer than its
    lines has one, and its first line gets the mark back, so that strict parsing sees it. The
    size of a compressed file says nothing about its lines; its mark stays hidden.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path, lineSep="\n")
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("modified_at"),
            F.col("_metadata.file_size").alias("_size"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_pos"),
            "value",
        )
    )
    splits = raw.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_pos").alias("_first"),
        F.max("_size").alias("_size"),
        F.sum(F.octet_length("value") + F.lit(1)).alias("_bytes"),
    )
    whole = Window.partitionBy("file_path")
    before = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    plain = ~F.col("file_path").rlike(COMPRESSED_NAME)
    splits = splits.select(
        "file_path",
        "block",
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        (plain & (F.col("_size") > F.sum("_bytes").over(whole))).alias("_marked"),
    )
    lines = raw.join(bounded_broadcast(splits), ["file_path", "block"])
    line_no = F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    value = F.when(F.col("_marked") & (line_no == 1), F.concat(F.lit("\ufeff"), "value")).otherwise(F.col("value"))
    return lines.select("file_path", "modified_at", line_no.cast("bigint").alias("line_no"), value.alias("value"))


def classify_label_lines(lines: DataFrame) -> DataFrame:
    """Labelled-point lines ``x,y,label`` parsed into x, y, cluster (null when bad)."""
    line = strip_one_cr(F.col("value"))
    fields = F.split(line, ",", -1)
    x = parse_number(trim_spaces_tabs(F.get(fields, 0)))
    y = parse_number(trim_spaces_tabs(F.get(fields, 1)))
    label = parse_integer(trim_spaces_tabs(F.get(fields, 2)))
    good = ~is_blank(line) & (F.size(fields) >= 3) & x.isNotNull() & y.isNotNull() & label.isNotNull()
    return lines.select("*", good.alias("good"), x.alias("x"), y.alias("y"), label.alias("cluster"))


def read_labeled_lines(lines: DataFrame) -> DataFrame:
    """Good labelled-point lines: the input's own columns (less value) plus x, y, cluster."""
    parsed = classify_label_lines(lines).filter(F.col("good"))
    keep = [c for c in lines.columns if c != "value"]
    return parsed.select(*keep, "x", "y", "cluster")


def read_labeled(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of ``x,y,label`` text files into file_path, x, y, cluster."""
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), "value")
    return read_labeled_lines(lines)


def labeled_text(labelled: DataFrame) -> DataFrame:
    """One ``x,y,label`` text line per labelled point.

    Doubles are written in Java's shortest round-trip form, so reading the
    line back gives the same double.
    """
    return labelled.select(
        F.concat_ws(",", F.col("x").cast("string"), F.col("y").cast("string"), F.col("cluster").cast("string")).alias("value")
    )


def write_labeled(labelled: DataFrame, path: str) -> None:
    """Write labelled points as a folder of ``x,y,label`` text files."""
    labeled_text(labelled).write.mode("errorifexists").text(path)
