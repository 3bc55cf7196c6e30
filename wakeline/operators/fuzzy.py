"""An exact edit-distance join that avoids comparing all pairs.

Uses the partition filter from Li, Deng, Wang and Feng, "Pass-Join" (2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, length, levenshtein, lit, substr

from wakeline.operators.joins import Lookup


def join_by_edit_distance(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str, max_edits: int
) -> DataFrame:
    """Return distinct row pairs where `text_col` is within `max_edits` of `term_col`, with the distance as `edits`.

    When a term is split into `max_edits + 1` segments, at least one must appear unchanged in a matching
    text, near its original position. Candidates are found by joining the text's substrings at those
    positions to the term segments.
    """
    n_segments = max_edits + 1
    shifts = range(-max_edits, max_edits + 1)
    # Shifting a segment requires edits before it; the remaining length difference requires edits after it.
    alignments = [
        [length_diff, shift]
        for length_diff in shifts
        for shift in shifts
        if abs(shift) + abs(length_diff - shift) <= max_edits
    ]

    def with_segments(
        df: DataFrame, column: str, term_length: Column, shift: Column
    ) -> DataFrame:
        start, end = (
            floor(col("_length") * (col("_piece_no") + step) / n_segments)
            for step in (0, 1)
        )
        return (
            df.withColumns(
                {
                    "_length": term_length,
                    "_piece_no": explode(lit(list(range(n_segments)))),
                }
            )
            .filter(start + shift >= 0)
            .withColumn(
                "_piece",
                substr(
                    column, (start + shift + 1).cast("int"), (end - start).cast("int")
                ),
            )
        )

    length_diff = col("_alignment")[0]
    shift = col("_alignment")[1]
    aligned = texts.withColumn("_alignment", explode(lit(alignments)))
    probes = with_segments(aligned, text_col, length(text_col) - length_diff, shift)
    segments = with_segments(terms, term_col, length(term_col), lit(0))
    # Texts longer than the longest term plus `max_edits` cannot match.
    max_term_length = terms.agg(F.max(length(term_col))).first()[0] or 0
    return (
        Lookup(segments, "_length", "_piece_no", "_piece")
        .join_to(probes.filter(length(text_col) <= max_term_length + max_edits))
        .select(
            *texts.columns,
            *terms.columns,
            levenshtein(text_col, term_col).alias("edits")
        )
        .filter(col("edits") <= max_edits)
        .distinct()
    )
