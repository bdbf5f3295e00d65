"""Corpus-wide deduplication of repeated line sequences, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.llm.tables import unused_column_names


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return the document, ``start`` and 128-bit hash of each ``width``-line sliding window that is not all blank."""
    line_hashes = F.transform(
        F.split("text", "\n"), lambda line: F.when(line.rlike(r"\S"), F.xxhash64(line))
    )
    hashed_df = docs.select(
        "id", F.xxhash64("text").alias("version"), line_hashes.alias("hashes")
    )
    window_count = F.greatest(F.size("hashes") - (width - 1), F.lit(0))
    windows = F.arrays_zip(
        *(
            F.slice("hashes", i + 1, window_count).alias(f"line{i}")
            for i in range(width)
        )
    )
    windows_df = hashed_df.select(
        "id", "version", F.posexplode(windows).alias("start", "run")
    )
    line_cols = [F.col(f"run.line{i}") for i in range(width)]
    hash_inputs = [F.coalesce(line, F.lit(0)) for line in line_cols]
    hash_cols = F.xxhash64(*hash_inputs).alias("high"), F.xxhash64(
        F.lit(1), *hash_inputs
    ).alias("low")
    return windows_df.where(F.coalesce(*line_cols).isNotNull()).select(
        "id", "version", "start", *hash_cols
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    To avoid skew, occurrences are ranked within salt buckets, then the first of each bucket is ranked across buckets.
    Even for a hot key, a task therefore processes only one bucket, or one row per bucket.
    """
    salt_buckets = int(windows_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def flag_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
        window_spec = Window.partitionBy("high", "low", *extra_keys).orderBy(
            F.asc_nulls_last("id"), "version", "start"
        )
        return df.withColumn("later", F.rank().over(window_spec) > 1)

    salted_df = windows_df.withColumn(
        "heat", F.pmod(F.xxhash64("id", "version", "start"), F.lit(salt_buckets))
    )
    # Repartition explicitly so both branches reuse the same shuffle and the texts are hashed only once.
    flagged_df = flag_duplicates(salted_df.repartition("high", "low", "heat"), "heat")
    return flagged_df.where("later").union(
        flag_duplicates(flagged_df.where("NOT later")).where("later")
    )


def _lines_outside_windows(lines: Column, starts: Column, width: int) -> Column:
    """Return the lines not covered by any window, given the windows' sorted ``starts``."""
    gap_starts = F.array_prepend(F.transform(starts, lambda start: start + width), 0)
    gap_ends = F.array_append(starts, F.size(lines))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda low, high: F.slice(lines, low + 1, F.greatest(high - low, F.lit(0))),
    )
    return F.flatten(gaps)


def remove_repeated_lines(
    docs: DataFrame, width: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every line in a window of ``width`` consecutive lines that occurred earlier anywhere in the corpus.

    Lines are split on line feeds and compared exactly, except that all blank lines are equal and all-blank
    windows are ignored. Occurrences are ordered by ``key`` (nulls last), then by line number. All rows and columns
    are preserved; ``text`` is rewritten, and ``n_lines`` and ``n_removed`` are added or replaced.

    A null text stays null and has no lines. A text with fewer than ``width`` lines is unchanged, and one with every
    line removed becomes empty. Rows with the same key and text count as one document and get the same result;
    different texts that share a key are ordered by their hash. The cost per text is linear in its length.
    """
    if width < 1:
        raise ValueError("A window needs a line at least.")
    id_col, hash_col, starts_col, lines_col, retained_col = unused_column_names(
        docs, "id", "version", "starts", "lines", "kept"
    )
    content = column(text).cast("string")
    duplicates_df = _find_duplicate_windows(
        _hash_line_windows(
            docs.select(column(key).alias("id"), content.alias("text")), width
        )
    )
    starts_df = (
        duplicates_df.groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("start")))
        .toDF(id_col, hash_col, starts_col)
    )

    join_condition = column(key).eqNullSafe(F.col(id_col)) & (
        F.xxhash64(content) == F.col(hash_col)
    )
    joined_df = docs.join(
        starts_df.hint("shuffle_hash"), join_condition, "left"
    ).withColumn(lines_col, F.split(content, "\n"))
    output_cols = {
        text: F.coalesce(F.array_join(retained_col, "\n"), content),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(
            F.array_size(lines_col) - F.array_size(retained_col), F.lit(0)
        ).cast("long"),
    }
    deduped_df = joined_df.withColumn(
        retained_col, _lines_outside_windows(F.col(lines_col), F.col(starts_col), width)
    )
    return deduped_df.withColumns(output_cols).drop(
        id_col, hash_col, starts_col, lines_col, retained_col
    )
