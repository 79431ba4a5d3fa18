"""Reports over the landed file corpus: identity, types, duplicates, skipped and rewritten files.

Plan shape shared by these jobs: every per-file feature (hash, detected type, name type, folder,
UTF-8 checks) is computed in the scan's own tasks, and only those small columns are shuffled.
File bytes never cross a shuffle, so a corpus where one content makes up a third of all rows
costs no more network traffic than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docspark.functions.hashing import content_hash
from docspark.functions.mime import SuffixRegistry
from docspark.functions.paths import is_hidden_name, landing_folder, path_extension
from docspark.functions.timestamps import utc_day, utc_timestamp
from docspark.functions.text import (bad_utf8_sequences, is_valid_utf8, lossy_utf8_decode,
                                     normalize_lines)
from docspark.operators.dedup import dedup_by_content, distinct_in_place
from docspark.operators.detect import SignatureModel, detect_with_model, name_type, signature_type
from docspark.tables import load

# Root below which sender folders are named in the landing zone.
LANDING_ROOT = "file:/data/landing/invoices/"
# Start of the corpus period; files dated earlier are reported as out of range.
CORPUS_START = "2024-01-01 00:00:00"


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "landed_files")


def _suffixes(spark: SparkSession, tables_dir: str) -> SuffixRegistry:
    return SuffixRegistry.from_dataframe(load(spark, tables_dir, "suffix_types"))


def content_hashes(files: DataFrame) -> DataFrame:
    """Path, time and SHA-256 of every file row, repeats included."""
    return files.select("path", "modificationTime", content_hash("content").alias("content_hash"))


def content_hash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content_hashes(_landed(spark, tables_dir))


def path_extensions(files: DataFrame) -> DataFrame:
    """Each distinct path with its name-based extension."""
    return files.select("path").distinct().select("path", path_extension("path").alias("extension"))


def path_extension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_extensions(_landed(spark, tables_dir))


def mime_from_filenames(files: DataFrame, suffixes: SuffixRegistry) -> DataFrame:
    """Each distinct path with the MIME type its name suggests."""
    return (files.select("path").distinct()
            .select("path", suffixes.mime_type("path").alias("mime_type")))


def mime_from_filename_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed path with the MIME type its file name suggests."""
    return mime_from_filenames(_landed(spark, tables_dir), _suffixes(spark, tables_dir))


def lossy_decoded_contents(files: DataFrame) -> DataFrame:
    """Each distinct content of a table decoded as UTF-8 with invalid bytes replaced, where it is
    read."""
    return distinct_in_place(files).select("content_hash", lossy_utf8_decode("content").alias("text"))


def lossy_utf8_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lossy_decoded_contents(_landed(spark, tables_dir))


def dedup_by_content_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _landed(spark, tables_dir)
    return dedup_by_content(files, keep_content=False).select(
        "content_hash", "path", "modificationTime", "length", "rows")


def signature_types(files: DataFrame) -> DataFrame:
    """Each distinct content with its type from the leading bytes. Detection runs where the
    file is read; only the hash and the two type strings are shuffled."""
    typed = files.select(content_hash("content").alias("content_hash"),
                         signature_type("content").alias("_t"))
    return (typed.groupBy("content_hash").agg(F.any_value("_t").alias("_t"))
            .select("content_hash", F.col("_t.mime_type").alias("mime_type"),
                    F.col("_t.extension").alias("extension")))


def detect_type_by_signature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct landed content typed by its leading bytes."""
    return signature_types(_landed(spark, tables_dir))


def name_fallback_types(files: DataFrame, suffixes: SuffixRegistry) -> DataFrame:
    """Paths of empty files, typed from their names alone (the detector has no answer)."""
    empty = files.where(F.col("length") == 0).select("path").distinct()
    t = name_type("path", suffixes)
    return empty.select("path", t.mime_type.alias("mime_type"),
                        t.extension.alias("extension"))


def detect_type_fallback_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty landed files typed from their names."""
    return name_fallback_types(_landed(spark, tables_dir), _suffixes(spark, tables_dir))


def dedup_savings_by_folder(files: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Per sender folder: rows, bytes, distinct contents and bytes that repeat content already
    seen in that folder."""
    per_content = (files.select(landing_folder("path", root).alias("folder"),
                                content_hash("content").alias("h"), "length")
                   .groupBy("folder", "h")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"),
                        F.max("length").alias("len")))
    return (per_content.groupBy("folder")
            .agg(F.sum("n").alias("files"), F.sum("b").alias("bytes"),
                 F.count(F.lit(1)).alias("distinct_contents"),
                 (F.sum("b") - F.sum("len")).alias("duplicate_bytes")))


def dedup_savings_by_folder_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedup_savings_by_folder(_landed(spark, tables_dir))


def corpus_type_profile(files: DataFrame) -> DataFrame:
    """Per lower-cased extension: rows, bytes, empty files and distinct contents."""
    per_content = (files.select(F.lower(path_extension("path")).alias("extension"),
                                content_hash("content").alias("h"), "length")
                   .groupBy("extension", "h")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b"),
                        F.sum(F.when(F.col("length") == 0, 1).otherwise(0)).alias("e")))
    return (per_content.groupBy("extension")
            .agg(F.sum("n").alias("files"), F.sum("b").alias("bytes"),
                 F.sum("e").cast("bigint").alias("empty_files"),
                 F.count(F.lit(1)).alias("distinct_contents")))


def corpus_type_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus_type_profile(_landed(spark, tables_dir))


def out_of_range_file_times(files: DataFrame, start: str = CORPUS_START) -> DataFrame:
    """Files dated before the corpus period, with their age in whole days at its start."""
    start_ts = utc_timestamp(start)
    old = files.where(F.col("modificationTime") < start_ts).select(
        "path", "modificationTime", "length")
    return (old.groupBy("path", "modificationTime").agg(F.max("length").alias("length"))
            .select("path", "modificationTime", "length",
                    F.floor((F.unix_micros(start_ts) - F.unix_micros("modificationTime"))
                            / F.lit(86_400_000_000)).cast("int").alias("age_days")))


def out_of_range_file_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return out_of_range_file_times(_landed(spark, tables_dir))


def skipped_file_report(files: DataFrame) -> DataFrame:
    """Paths a plain binary-file scan silently skips: hidden names, then empty files."""
    per_path = files.groupBy("path").agg(F.max(F.col("length") == 0).alias("_empty"))
    reason = F.when(is_hidden_name("path"), "hidden").when(F.col("_empty"), "empty")
    return per_path.select("path", reason.alias("reason")).where(F.col("reason").isNotNull())


def skipped_file_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return skipped_file_report(_landed(spark, tables_dir))


def path_rewrite_conflicts(files: DataFrame) -> DataFrame:
    """Paths written more than once with different bytes, with the latest version's hash."""
    per_version = (files.select("path", "modificationTime", content_hash("content").alias("h"))
                   .groupBy("path", "h")
                   .agg(F.min("modificationTime").alias("t0"),
                        F.max("modificationTime").alias("t1")))
    return (per_version.groupBy("path")
            .agg(F.count(F.lit(1)).alias("versions"), F.min("t0").alias("first_time"),
                 F.max("t1").alias("last_time"), F.max_by("h", "t1").alias("last_hash"))
            .where(F.col("versions") >= 2))


def path_rewrite_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_rewrite_conflicts(_landed(spark, tables_dir))


def normalized_text_duplicates(files: DataFrame) -> DataFrame:
    """Groups of distinct text contents whose normalised text is the same."""
    t = signature_type("content")
    texts = (files.where(t.mime_type == "text/plain")
             .select(content_hash("content").alias("h"),
                     F.sha2(normalize_lines(lossy_utf8_decode("content")), 256).alias("text_hash"))
             .distinct())
    return (texts.groupBy("text_hash")
            .agg(F.count(F.lit(1)).alias("contents"),
                 F.array_sort(F.collect_list("h")).alias("content_hashes"))
            .where(F.col("contents") >= 2))


def normalized_text_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_text_duplicates(_landed(spark, tables_dir))


def content_type_mismatch(files: DataFrame, suffixes: SuffixRegistry) -> DataFrame:
    """Files whose name promises one type while their bytes are another."""
    pairs = files.select("path", content_hash("content").alias("content_hash"),
                         suffixes.mime_type("path").alias("name_type"),
                         signature_type("content").mime_type.alias("content_type"))
    return (pairs.where(F.col("name_type").isNotNull() & F.col("content_type").isNotNull()
                        & (F.col("name_type") != F.col("content_type")))
            .distinct())


def content_type_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content_type_mismatch(_landed(spark, tables_dir), _suffixes(spark, tables_dir))


def invalid_utf8_files(files: DataFrame, suffixes: SuffixRegistry) -> DataFrame:
    """Text-named files whose bytes are not valid UTF-8, with the number of bad sequences."""
    named_text = suffixes.mime_type("path").startswith("text/")
    bad = files.where(named_text & ~is_valid_utf8("content"))
    return (bad.select("path", content_hash("content").alias("content_hash"),
                       bad_utf8_sequences("content").alias("bad_sequences"))
            .distinct())


def invalid_utf8_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_utf8_files(_landed(spark, tables_dir), _suffixes(spark, tables_dir))


def approx_distinct_contents(files: DataFrame, root: str = LANDING_ROOT,
                             rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct contents per sender folder.

    The sketch hashes the bytes directly (no SHA-256) and is merged map-side, so each task
    ships a fixed-size sketch per folder; ``rsd`` 0.01 keeps the error well inside 5%.
    """
    return (files.select(landing_folder("path", root).alias("folder"), "content")
            .groupBy("folder")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.approx_count_distinct("content", rsd).cast("double").alias("distinct_estimate")))


def approx_distinct_contents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_contents(_landed(spark, tables_dir))



def detect_file_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every distinct content with a supplied model (here the leading-byte model),
    loaded once per task; rows the model rejects keep their error."""
    typed = detect_with_model(distinct_in_place(_landed(spark, tables_dir)), SignatureModel)
    return typed.select("content_hash", "mime_type", "extension", "detect_error")


def late_arrival_report(arrivals: DataFrame, root: str = LANDING_ROOT) -> DataFrame:
    """Files over a day older than the one that arrived before them in their sender folder.

    ``look_back_s`` is how far a file lies behind the newest earlier file of its folder, and
    ``folder_look_back_s`` the largest such distance in the folder. Files are compared within each
    folder and day of arrival; one summary row per folder and day carries the last and newest file
    time on to later days, so a busy folder is split by day.
    """
    by_day, time = ["folder", "day"], F.col("modificationTime")
    order = F.struct("arrived_at", "arrival_id")
    files = arrivals.select("arrival_id", "arrived_at", "path", "modificationTime",
                            landing_folder("path", root).alias("folder"), utc_day("arrived_at").alias("day"))
    days = files.groupBy(*by_day).agg(F.max(time).alias("newest"), F.max_by(time, order).alias("last"))
    earlier = Window.partitionBy("folder").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(F.col("folder").alias("_folder"), F.col("day").alias("_day"),
                          F.max("newest").over(earlier).alias("newest_before"),
                          F.last("last").over(earlier).alias("last_before"))
    in_day = Window.partitionBy(*by_day).orderBy("arrived_at", "arrival_id")
    newest = F.greatest("newest_before", F.max(time).over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    behind = F.unix_micros(newest) - F.unix_micros(time)
    placed = (files.join(carried, F.col("folder").eqNullSafe(F.col("_folder")) & (F.col("day") == F.col("_day")))
              .withColumn("previous_time", F.coalesce(F.lag(time).over(in_day), "last_before"))
              .withColumn("behind", behind))
    widest = placed.groupBy(F.col("folder").alias("_f")).agg(F.max("behind").alias("widest"))
    late = F.unix_micros("previous_time") - F.unix_micros(time) > 86_400_000_000
    return (placed.where(late).join(widest, F.col("folder").eqNullSafe(F.col("_f")))
            .select("arrival_id", "folder", "path", "modificationTime", "previous_time",
                    F.expr("behind div 1000000").alias("look_back_s"),
                    F.expr("widest div 1000000").alias("folder_look_back_s")))


def late_arrival_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrival_report(load(spark, tables_dir, "file_arrivals"))


# Check SQL (DuckDB, tables registered as views under their names) for the exact reports.
CONTENT_HASHES_SQL = """
SELECT path, modificationTime, sha256(content) AS content_hash FROM landed_files
"""

PATH_EXTENSIONS_SQL = """
SELECT path, CASE WHEN name = '' THEN NULL ELSE regexp_extract(name, '[^.]*$') END AS extension
FROM (SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name FROM landed_files)
"""

DEDUP_BY_CONTENT_SQL = """
SELECT sha256(content) AS content_hash, min(path) AS path,
       arg_min(modificationTime, path) AS modificationTime, arg_min(length, path) AS length,
       count(*)::BIGINT AS rows
FROM landed_files GROUP BY 1
"""

DEDUP_SAVINGS_BY_FOLDER_SQL = """
WITH f AS (
  SELECT CASE WHEN starts_with(path, 'file:/data/landing/invoices/')
              THEN split_part(substr(path, 29), '/', 1) END AS folder,
         sha256(content) AS h, length
  FROM landed_files),
c AS (SELECT folder, h, count(*) AS n, sum(length) AS b, max(length) AS len
      FROM f GROUP BY folder, h)
SELECT folder, sum(n)::BIGINT AS files, sum(b)::BIGINT AS bytes,
       count(*)::BIGINT AS distinct_contents, (sum(b) - sum(len))::BIGINT AS duplicate_bytes
FROM c GROUP BY folder
"""

CORPUS_TYPE_PROFILE_SQL = """
WITH n AS (SELECT regexp_extract(path, '[^/]*$') AS name, content, length FROM landed_files),
f AS (SELECT lower(CASE WHEN name = '' THEN NULL ELSE regexp_extract(name, '[^.]*$') END)
             AS extension, sha256(content) AS h, length FROM n),
c AS (SELECT extension, h, count(*) AS n, sum(length) AS b,
             sum(CASE WHEN length = 0 THEN 1 ELSE 0 END) AS e
      FROM f GROUP BY extension, h)
SELECT extension, sum(n)::BIGINT AS files, sum(b)::BIGINT AS bytes,
       sum(e)::BIGINT AS empty_files, count(*)::BIGINT AS distinct_contents
FROM c GROUP BY extension
"""

OUT_OF_RANGE_FILE_TIMES_SQL = """
SELECT path, modificationTime, max(length) AS length,
       floor((epoch_us(TIMESTAMPTZ '2024-01-01 00:00:00+00') - epoch_us(modificationTime))
             / 86400000000)::INTEGER AS age_days
FROM landed_files
WHERE modificationTime < TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY path, modificationTime
"""

SKIPPED_FILE_REPORT_SQL = """
WITH p AS (SELECT path, regexp_extract(path, '[^/]*$') AS name, bool_or(length = 0) AS empty
           FROM landed_files GROUP BY path)
SELECT path, CASE WHEN starts_with(name, '.') OR starts_with(name, '_') THEN 'hidden'
                  WHEN empty THEN 'empty' END AS reason
FROM p WHERE starts_with(name, '.') OR starts_with(name, '_') OR empty
"""

PATH_REWRITE_CONFLICTS_SQL = """
WITH v AS (SELECT path, sha256(content) AS h, min(modificationTime) AS t0,
                  max(modificationTime) AS t1
           FROM landed_files GROUP BY path, h)
SELECT path, count(*)::BIGINT AS versions, min(t0) AS first_time, max(t1) AS last_time,
       arg_max(h, t1) AS last_hash
FROM v GROUP BY path HAVING count(*) >= 2
"""

LATE_ARRIVALS_SQL = """
WITH f AS (SELECT *, CASE WHEN starts_with(path, 'file:/data/landing/invoices/')
                           AND contains(substr(path, 29), '/')
                     THEN split_part(substr(path, 29), '/', 1) END AS folder FROM file_arrivals),
p AS (SELECT *, lag(modificationTime) OVER w AS previous_time,
             epoch_us(max(modificationTime) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
             - epoch_us(modificationTime) AS behind
      FROM f WINDOW w AS (PARTITION BY folder ORDER BY arrived_at, arrival_id)),
q AS (SELECT *, max(behind) OVER (PARTITION BY folder) AS widest FROM p)
SELECT arrival_id, folder, path, modificationTime, previous_time,
       (behind // 1000000)::BIGINT AS look_back_s, (widest // 1000000)::BIGINT AS folder_look_back_s
FROM q WHERE epoch_us(previous_time) - epoch_us(modificationTime) > 86400000000
"""
