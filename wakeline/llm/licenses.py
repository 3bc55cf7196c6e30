"""Detect licence texts and notices using the Dice coefficient over word bigrams.

The scan is a single projection of built-in functions, so it needs no shuffle and runs no Python on executors.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_sort,
    array_union,
    col,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wakeline.llm.columns import with_struct_fields
from wakeline.llm.license_notices import NAME_SUFFIXES, notice_templates
from wakeline.llm.license_texts import standard_texts

# Templates are embedded in the query plan and sent to every executor, so their total size is capped.
MAX_TEMPLATE_BYTES = 16 * 1024 * 1024

# Paragraph, line and sentence delimiters.
_PASSAGE_BREAKS = [r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s"]
_WORD = r"[\p{L}\p{N}]+"
_SEPARATOR = r"[^\p{L}\p{N}]"
_EPSILON = 1e-9


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """Annotate each row of `documents` with the licences detected in its `text` column.

    `templates` maps each licence to its text variants and defaults to `common_templates()`; use
    `read_templates` to load others. The candidate *passages* are the full text, its paragraphs, lines and
    sentences, and the word spans that best match a template regardless of boundaries, so a licence embedded
    in a long file or sentence is also detected. A span matches a common notice only if it includes the end
    of the licence name: "This work is licensed under the" covers most of several notices but identifies
    none. Each passage is lowercased, stripped of punctuation, and matched to the template with the highest
    Dice coefficient over word bigram sets, provided it is at least `min_dice`. Adds or replaces these columns:

    * `licenses`: all detected licences, sorted, excluding matches contained in another licence's better match;
    * `license`, `dice` and `evidence`: the licence, score and original passage of the best match.

    Ties are broken by the longer template, then by licence name. If nothing matches, as with null or empty
    text, `licenses` is empty and the other columns are null. Templates shorter than two words never match.
    Rows are scanned independently, so duplicates are preserved and empty input produces empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    prepared = _prepare_templates(
        documents.sparkSession, common_templates() if templates is None else templates
    )
    # To reach `min_dice`, the intersection (and therefore each set) must be at least this fraction of either set's size.
    min_overlap_ratio = min_dice / (2 - min_dice) - _EPSILON
    templates_col = _json_literal(
        prepared,
        "array<struct<license: string, bigrams: array<string>, name_end: string>>",
    )
    vocabulary = _json_literal(
        sorted({bigram for template in prepared for bigram in template["bigrams"]}),
        "array<string>",
    )
    anchors = sorted(
        {
            bigram
            for template in prepared
            for bigram in _select_anchor_bigrams(template["bigrams"], min_overlap_ratio)
        }
    )
    anchor_pattern = "(?<![a-z])" + _build_trie_regex(anchors).replace(
        " ", f"{_SEPARATOR}++"
    )

    def has_anchor(text: Column) -> Column:
        return _normalize_text(text).rlike(anchor_pattern)

    text = col("text").cast("string")
    segments = array_distinct(
        concat(array(text), *(split(text, delimiter) for delimiter in _PASSAGE_BREAKS))
    )
    span_passages = _find_matching_passages(
        text, templates_col, vocabulary, min_dice, min_overlap_ratio
    )
    candidates = when(
        has_anchor(text), array_union(F.filter(segments, has_anchor), span_passages)
    ).otherwise(array())
    best_matches = transform(
        candidates,
        lambda passage: _nearest_template(passage, templates_col, min_overlap_ratio),
    )
    matches = F.filter(
        best_matches, lambda match: -match["negated_dice"] >= min_dice - _EPSILON
    )
    return with_struct_fields(documents, _bind_once(matches, _summarize_matches))


def common_templates() -> dict[str, list[str]]:
    """Return the notices of common licences, plus the standard texts or headers that files include in full."""
    templates = notice_templates()
    return templates | {
        name: [*templates.get(name, ()), text]
        for name, text in standard_texts().items()
    }


def read_templates(spark: SparkSession, directory: str) -> dict[str, list[str]]:
    """Load templates from a directory of full licence texts, each in a UTF-8 file named `<licence>.txt`."""
    files = spark.read.load(directory, "binaryFile", pathGlobFilter="*.txt")
    _check_size(files.agg(F.sum("length")).first()[0] or 0)
    license_texts = files.select(
        regexp_extract("path", r"([^/]+)\.txt$", 1), col("content").cast("string")
    )
    return {name: [text] for name, text in license_texts.collect()}


def _check_size(n_bytes: int) -> None:
    if n_bytes > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_BYTES} bytes of templates at a time"
        )


def _prepare_templates(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> list[dict]:
    """Compute each template's distinct `bigrams` and optional `name_end`, using the same expression as for documents."""
    variants = [
        {"license": name, "text": text}
        for name, texts in templates.items()
        for text in texts
    ]
    _check_size(sum(len(variant["text"].encode()) for variant in variants))
    exploded = inline(
        _json_literal(variants, "array<struct<license: string, text: string>>")
    )
    template_bigrams = (
        spark.range(1, numPartitions=1)
        .select(exploded)
        .select("license", "text", _bigrams(col("text")))
    )
    notices = {text for texts in notice_templates().values() for text in texts}
    return [
        {
            "license": name,
            "bigrams": sorted(set(bigrams)),
            "name_end": _find_name_end_bigram(bigrams) if text in notices else None,
        }
        for name, text, bigrams in template_bigrams.collect()
        if bigrams
    ]


def _find_name_end_bigram(bigrams: list[str]) -> str:
    """Return the bigram that ends the licence name in a notice."""
    return next(
        bigram for bigram in reversed(bigrams) if bigram.split()[1] not in NAME_SUFFIXES
    )


def _select_anchor_bigrams(bigrams: list[str], min_overlap_ratio: float) -> list[str]:
    """Select enough bigrams that any matching passage must contain at least one (prefix filtering).

    Longer bigrams are preferred because they are rarer.
    """
    return sorted(bigrams, key=len, reverse=True)[
        : len(bigrams) - math.ceil(min_overlap_ratio * len(bigrams)) + 1
    ]


def _build_trie_regex(phrases: list[str], depth: int = 3) -> str:
    """Build a regex matching any of the sorted `phrases`, branching on leading characters to limit backtracking."""
    if depth:
        prefix_groups = groupby(phrases, key=lambda phrase: phrase[0])
        phrases = [
            prefix + _build_trie_regex([phrase[1:] for phrase in group], depth - 1)
            for prefix, group in prefix_groups
        ]
    return f"(?:{'|'.join(phrases)})"


def _find_matching_passages(
    text: Column,
    templates: Column,
    vocabulary: Column,
    min_dice: float,
    min_overlap_ratio: float,
) -> Column:
    """Return the original text of each template's `_best_spans`. `vocabulary` holds the bigrams of all templates."""
    # Each token is an unnormalized word together with the separators that precede it.
    raw_tokens = regexp_extract_all(text, lit(rf"\G{_SEPARATOR}*+{_WORD}"), 0)

    def match_templates(bigrams: Column, vocab_hits: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            n_shared = size(array_intersect(template["bigrams"], vocab_hits))
            has_license_name = template["name_end"].isNull() | array_contains(
                vocab_hits, template["name_end"]
            )
            return has_license_name & (
                n_shared >= size(template["bigrams"]) * min_overlap_ratio
            )

        def find_spans(candidates: Column, occurrences: Column) -> Column:
            def find_template_spans(template: Column, prev_positions: Column) -> Column:
                hits = F.filter(
                    occurrences,
                    lambda occurrence: array_contains(
                        template["bigrams"], occurrence["bigram"]
                    ),
                )
                return _bind_once(
                    hits,
                    lambda hits: _best_spans(
                        template, hits, prev_positions, min_dice, min_overlap_ratio
                    ),
                )

            return _bind_once(
                occurrences["earlier"],
                lambda positions: transform(
                    candidates,
                    lambda template: find_template_spans(template, positions),
                ),
            )

        def extract_span_text(span: Column, tokens: Column) -> Column:
            span_tokens = F.slice(
                tokens, span["start"] + 1, span["end"] - span["start"] + 2
            )
            return regexp_substr(array_join(span_tokens, ""), lit(f"(?s){_WORD}.*"))

        def extract_passages(candidates: Column) -> Column:
            spans = flatten(
                _bind_once(
                    _with_adjacent_occurrences(bigrams),
                    lambda occurrences: find_spans(candidates, occurrences),
                )
            )
            passages = _bind_once(
                raw_tokens,
                lambda tokens: transform(
                    spans, lambda span: extract_span_text(span, tokens)
                ),
            )
            return when(size(candidates) > 0, passages).otherwise(array())

        return _bind_once(F.filter(templates, is_candidate), extract_passages)

    def scan_bigrams(bigrams: Column) -> Column:
        return _bind_once(
            array_intersect(vocabulary, bigrams),
            lambda vocab_hits: match_templates(bigrams, vocab_hits),
        )

    return _bind_once(_bigrams(text), scan_bigrams)


def _with_adjacent_occurrences(bigrams: Column) -> Column:
    """Annotate each `bigram` with its position (`place`) and its previous (`earlier`) and next (`later`) occurrence.

    If there is no such occurrence, `earlier` is -1 and `later` is the array length.
    """

    def link_occurrences(sorted_bigrams: Column) -> Column:
        def link_occurrence(current: Column, index: Column) -> Column:
            def position_or_default(neighbor: Column, default: Column) -> Column:
                return when(
                    neighbor["bigram"] == current["bigram"], neighbor["place"]
                ).otherwise(default)

            return struct(
                current["place"].alias("place"),
                current["bigram"].alias("bigram"),
                position_or_default(get(sorted_bigrams, index - 1), lit(-1)).alias(
                    "earlier"
                ),
                position_or_default(
                    get(sorted_bigrams, index + 1), size(sorted_bigrams)
                ).alias("later"),
            )

        return sort_array(transform(sorted_bigrams, link_occurrence))

    indexed_bigrams = transform(
        bigrams,
        lambda bigram, position: struct(
            bigram.alias("bigram"), position.alias("place")
        ),
    )
    return _bind_once(sort_array(indexed_bigrams), link_occurrences)


def _best_spans(
    template: Column,
    hits: Column,
    prev_positions: Column,
    min_dice: float,
    min_overlap_ratio: float,
) -> Column:
    """Return bigram spans scoring at least `min_dice`, keeping the best per `start` and then the best per `end`.

    `hits` holds the entries from `_with_adjacent_occurrences` whose bigram is in the template, and
    `prev_positions` holds the `earlier` field of every bigram in the text. Trimming a boundary bigram that
    is not a hit, or a leading bigram that recurs within the span, never lowers the score. So only spans
    that start at a hit and end at a hit before the first one recurs are scored, which keeps the cost
    linear on repetitive text.
    """
    template_size = size(template["bigrams"])

    def make_state(*values: Column) -> Column:
        names = ["place", "n_distinct", "n_shared", "is_named", "dice", "end"]
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    def find_best_span(first_hit: Column, index: Column) -> Column:
        start = first_hit["place"]

        def extend_span(acc: Column, hit: Column) -> Column:
            n_shared = acc["n_shared"] + 1
            has_license_name = acc["is_named"] | hit["bigram"].eqNullSafe(
                template["name_end"]
            )

            def score_span(n_distinct: Column) -> Column:
                dice = when(
                    has_license_name, 2 * n_shared / (n_distinct + template_size)
                ).otherwise(0.0)
                end = when(dice > acc["dice"], hit["place"]).otherwise(acc["end"])
                return make_state(
                    hit["place"],
                    n_distinct,
                    n_shared,
                    has_license_name,
                    greatest(dice, acc["dice"]),
                    end,
                )

            added_prev_positions = F.slice(
                prev_positions, acc["place"] + 2, hit["place"] - acc["place"]
            )
            n_distinct = acc["n_distinct"] + size(
                F.filter(added_prev_positions, lambda position: position < start)
            )
            return when(
                acc["n_distinct"] * min_overlap_ratio > template_size, acc
            ).otherwise(_bind_once(n_distinct, score_span))

        def finalize_span(acc: Column) -> Column:
            return struct(
                acc["end"].alias("end"),
                (-acc["dice"]).alias("negated_dice"),
                start.alias("start"),
            )

        following_hits = F.slice(hits, index + 1, first_hit["later"] - start)
        end_hits = F.filter(
            following_hits,
            lambda hit: (hit["place"] < first_hit["later"]) & (hit["earlier"] < start),
        )
        initial_state = make_state(
            start - 1, lit(0), lit(0), template["name_end"].isNull(), lit(0.0), start
        )

        def select_best_end(end_hits: Column) -> Column:
            return when(
                size(end_hits) >= template_size * min_overlap_ratio,
                aggregate(end_hits, initial_state, extend_span, finalize_span),
            )

        # A hit immediately before this start improves every span from here, unless the span already contains its bigram.
        prev_hit = get(hits, index - 1)
        is_dominated = (prev_hit["place"] == start - 1) & (
            prev_hit["later"] >= first_hit["later"]
        )
        return when(is_dominated, None).otherwise(_bind_once(end_hits, select_best_end))

    def keep_best_per_end(sorted_spans: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: ~span["end"].eqNullSafe(
                get(sorted_spans, index - 1)["end"]
            ),
        )

    spans = F.filter(
        transform(hits, find_best_span),
        lambda span: -span["negated_dice"] >= min_dice - _EPSILON,
    )
    return _bind_once(sort_array(spans), keep_best_per_end)


def _nearest_template(
    passage: Column, templates: Column, min_overlap_ratio: float
) -> Column:
    """Return the passage's best match among templates of compatible size, as a struct that sorts best first."""

    def find_best_match(bigrams: Column) -> Column:
        def has_compatible_size(template: Column) -> Column:
            sizes = size(bigrams), size(template["bigrams"])
            return least(*sizes) >= greatest(*sizes) * min_overlap_ratio

        def score_template(template: Column) -> Column:
            n_shared = size(array_intersect(bigrams, template["bigrams"]))
            return struct(
                (-2 * n_shared / (size(bigrams) + size(template["bigrams"]))).alias(
                    "negated_dice"
                ),
                (-size(template["bigrams"])).alias("negated_size"),
                template["license"].alias("license"),
                passage.alias("evidence"),
            )

        return array_min(
            transform(F.filter(templates, has_compatible_size), score_template)
        )

    return _bind_once(array_distinct(_bigrams(passage)), find_best_match)


def _summarize_matches(matches: Column) -> Column:
    def find_best_match(license_name: Column) -> Column:
        best = array_min(
            F.filter(matches, lambda match: match["license"] == license_name)
        )
        return _bind_once(
            best,
            lambda match: match.withField(
                "words", array_join(_tokenize(match["evidence"]), " ")
            ),
        )

    def build_summary(best_matches: Column) -> Column:
        def is_subsumed(match: Column) -> Column:
            return exists(
                best_matches,
                lambda other: (other < match) & other["words"].contains(match["words"]),
            )

        best = array_min(best_matches)
        return struct(
            best["license"].alias("license"),
            (-best["negated_dice"]).alias("dice"),
            best["evidence"].alias("evidence"),
            F.filter(best_matches, lambda match: ~is_subsumed(match))["license"].alias(
                "licenses"
            ),
        )

    return _bind_once(
        transform(array_sort(array_distinct(matches["license"])), find_best_match),
        build_summary,
    )


def _normalize_text(text: Column) -> Column:
    # Lowercasing İ produces a trailing combining mark, which would split the word into two tokens.
    return replace(
        lower(replace(text, lit("İ"), lit("i"))), lit("licenc"), lit("licens")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(_normalize_text(text), lit(_WORD), 0)


def _bigrams(text: Column) -> Column:
    def join_adjacent_words(words: Column) -> Column:
        pairs = transform(
            words,
            lambda word, position: concat(word, lit(" "), get(words, position + 1)),
        )
        return array_compact(pairs)

    return _bind_once(_tokenize(text), join_adjacent_words)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does not eliminate common subexpressions inside lambdas."""
    return transform(array(value), func)[0]


def _json_literal(values: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(values)), data_type)
