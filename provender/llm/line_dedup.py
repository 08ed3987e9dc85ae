"""Deduplicate runs of lines across a corpus using winnowing, keeping the first occurrence.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash of every window as a
fingerprint, so two passages that share a whole window are guaranteed to share a fingerprint. Each
occurrence is joined only to its fingerprint's first occurrence, avoiding an all-pairs join, and the
match is extended in both directions. Only hashes are shuffled until the texts are rewritten.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.llm.text import (
    NON_WHITESPACE_PATTERN,
    ASCII_WHITESPACE,
    empty_if_null,
    row_key,
    word_count,
)
from provender.toolkit.combine import LARGE_LOOKUP_SALTS, salted_join
from provender.toolkit.workspace import stage_to_parquet

# Split only before non-blank lines, so blank lines stay attached to the preceding line.
_LINE_BREAK_PATTERN = rf"\n(?=[\x20\x09\x0B-\x0D]*+{NON_WHITESPACE_PATTERN})"


@dataclass(frozen=True)
class MinRunLength:
    """Thresholds for removing a duplicate run: at least ``lines`` lines or ``words`` words.

    Shorter duplicates, such as a heading or a licence line, are expected and are kept.
    """

    lines: int = 3
    words: int = 50

    @property
    def reach(self) -> int:
        """Maximum number of lines a window can extend on either side of its fingerprint."""
        return self.lines - 1


def remove_repeated_lines(
    docs: DataFrame,
    min_run: MinRunLength = MinRunLength(),
    id_column: str = "doc_id",
    text_column: str = "text",
    removed_column: str | None = "removed_lines",
) -> DataFrame:
    """Remove runs of lines that meet ``min_run`` and also occur earlier in the corpus.

    Occurrences are ordered by id (nulls last), then by line; a run may repeat within a document.
    Lines are trimmed and compared by a 64-bit hash. Blank lines don't break a run and are treated
    as part of the preceding line. ``removed_column`` holds the zero-based indices of the removed
    lines, not counting blank lines, and overwrites any existing column of that name. All rows and
    all other columns are preserved, even if no text remains. Null and empty texts are unchanged.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if min_run.lines < 1:
        raise ValueError("A run has at least one line")
    keyed_docs = docs.select(
        row_key(id_column, text_column).alias("key"), F.struct("*").alias("row")
    )
    text = F.col("row").getField(text_column)
    matches = _matches(
        _compute_winnowing_fingerprints(keyed_docs, text, min_run), min_run
    )
    removed_lines = (
        matches.filter(_meets_min_length(F.col("before"), F.col("after"), min_run))
        .select("place", "before", "after")
        .unionByName(_find_remaining_repeats(matches, min_run))
        .selectExpr(
            "place.key",
            "explode(sequence(place.line - before, place.line + after)) line",
        )
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("line")).alias("removed"))
    )
    lines = F.col("lines")
    kept_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    deduplicated_text = F.array_join(
        F.transform(kept_indices, lambda index: lines[index]), "\n"
    )
    row = F.col("row").withField(text_column, F.coalesce("rewritten", text))
    if removed_column:
        row = row.withField(removed_column, F.coalesce("removed", F.array()))
    # The removals grow with the corpus, so never broadcast them. A shuffle hash join avoids sorting texts.
    return (
        keyed_docs.join(
            stage_to_parquet(removed_lines, "removed-lines").hint("shuffle_hash"),
            "key",
            "left",
        )
        .withColumn(
            "lines", F.when(F.isnotnull("removed"), F.split(text, _LINE_BREAK_PATTERN))
        )
        .withColumn("rewritten", deduplicated_text)
        .select(row.alias("row"))
        .select("row.*")
    )


def _compute_winnowing_fingerprints(
    keyed_docs: DataFrame, text: Column, min_run: MinRunLength
) -> DataFrame:
    """Return the lines with the minimum hash in any window, with their ``windows`` and context lines."""
    radius, lines = min_run.reach, F.col("lines")

    def compute_line_features(line: Column) -> Column:
        trimmed = F.btrim(line, F.lit(ASCII_WHITESPACE))
        return F.struct(
            F.xxhash64(trimmed).alias("hash"), word_count(line).alias("words")
        )

    def get_context_lines(_: Column, index: Column) -> Column:
        context_lines = (
            F.get(lines, index + offset) for offset in range(-radius, radius + 1)
        )
        return F.array(*(F.when(line["words"] > 0, line) for line in context_lines))

    windows = (
        _window_if_minimum(before, after, min_run)
        for before in range(radius + 1)
        for after in range(radius + 1 - before)
    )
    return stage_to_parquet(
        keyed_docs.withColumn(
            "lines",
            F.transform(
                F.split(empty_if_null(text), _LINE_BREAK_PATTERN), compute_line_features
            ),
        )
        .select(
            "key",
            F.posexplode(F.transform(lines, get_context_lines)).alias("line", "around"),
        )
        .selectExpr(
            "struct(key, line) place", "around.hash hashes", "around.words words"
        )
        .withColumn("windows", F.array_compact(F.array(*windows)))
        .filter(F.size("windows") > 0),
        "line-fingerprints",
    ).withColumn("fingerprint", F.col("hashes")[radius])


def _window_if_minimum(before: int, after: int, min_run: MinRunLength) -> Column:
    """Return a line's window if it meets ``min_run`` and the line is its rightmost minimum, else null."""
    hashes, centre = F.col("hashes"), min_run.reach
    conditions = [
        hashes[centre].isNotNull(),
        *(hashes[centre - offset] >= hashes[centre] for offset in range(1, before + 1)),
        *(hashes[centre + offset] > hashes[centre] for offset in range(1, after + 1)),
        _meets_min_length(F.lit(before), F.lit(after), min_run),
    ]
    window = F.struct(F.lit(before).alias("before"), F.lit(after).alias("after"))
    return F.when(reduce(operator.and_, conditions), window)


def _meets_min_length(before: Column, after: Column, min_run: MinRunLength) -> Column:
    radius = min_run.reach
    num_words = sum(
        F.when(
            F.lit(offset).between(-before, after), F.col("words")[radius + offset]
        ).otherwise(0)
        for offset in range(-radius, radius + 1)
    )
    return (before + after + 1 >= min_run.lines) | (num_words >= min_run.words)


def _join_first_occurrence(occurrences: DataFrame, join_key: str) -> DataFrame:
    """Return each key's later occurrences, with the first one's position and hashes in ``first``."""
    first_occurrences = (
        occurrences.groupBy(join_key)
        .agg(
            F.min(F.struct("place", "hashes")).alias("first"),
            F.count("*").alias("places"),
        )
        .filter("places > 1")
        .drop("places")
    )
    is_later = F.col("place") > F.col("first.place")
    return salted_join(
        occurrences,
        first_occurrences,
        [join_key],
        ["place"],
        "inner",
        LARGE_LOOKUP_SALTS,
        is_later,
    )


def _matches(fingerprints: DataFrame, min_run: MinRunLength) -> DataFrame:
    """Match fingerprints to their first occurrence and count the matching lines ``before`` and ``after``.

    Extension stops at the window radius, since other fingerprints cover the rest of a longer run.
    """

    def count_matching_lines(direction: int) -> Column:
        match_length = F.lit(min_run.reach)
        for offset in range(min_run.reach, 0, -1):
            index = min_run.reach + direction * offset
            is_match = F.col("hashes")[index] == F.col("first.hashes")[index]
            match_length = F.when(is_match, match_length).otherwise(offset - 1)
        return match_length

    matches = _join_first_occurrence(fingerprints, "fingerprint")
    extended_matches = matches.withColumns(
        {"before": count_matching_lines(-1), "after": count_matching_lines(1)}
    )
    return stage_to_parquet(
        extended_matches.drop("first", "fingerprint"), "line-matches"
    )


def _find_remaining_repeats(matches: DataFrame, min_run: MinRunLength) -> DataFrame:
    """Find duplicates among the windows not covered by the match with the first occurrence.

    A common line may first occur in a different context from the run it fingerprints.
    """
    window_hashes_sql = (
        f"slice(hashes, {min_run.reach} - before + 1, before + after + 1)"
    )
    uncovered_windows = (
        matches.withColumn("span", F.explode("windows"))
        .filter("span.before > before OR span.after > after")
        .select("place", "hashes", "span.*")
        .withColumn("content", F.expr(window_hashes_sql))
    )
    return _join_first_occurrence(uncovered_windows, "content").select(
        "place", "before", "after"
    )
