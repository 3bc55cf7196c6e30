"""Rule-based URL filtering with a fallback to logistic regression on hashed character n-grams."""

import json
import string
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from wakeline.llm.arrays import code_points, run_indices, slice_by_weight
from wakeline.llm.columns import sanitize_text
from wakeline.llm.logistic import SparseRows, fit_logistic, predict_proba
from wakeline.llm.words import hash_ngrams

ALLOW, BLOCK = "allow", "block"
GRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 1 << 17

_CHARACTERS_PER_BATCH = 200_000


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a lowercase `host`, including its subdomains, and a `path` prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}")


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hashed n-gram, followed by the intercept."""

    weights: np.ndarray

    def block_scores(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        """Return the probability that each URL should be blocked."""
        hosts, paths = hosts.to_pylist(), paths.to_pylist()
        chunks = slice_by_weight(
            [len(host) + len(path) for host, path in zip(hosts, paths)],
            _CHARACTERS_PER_BATCH,
        )
        scores = [
            predict_proba(
                _extract_ngram_features(hosts[chunk], paths[chunk]), self.weights
            )
            for chunk in chunks
        ]
        return pa.array(np.concatenate(scores))


def fit_url_model(
    labelled: DataFrame, max_rows: int = 20_000, penalty: float = 0.3
) -> UrlModel:
    """Fit a model on at most `max_rows` distinct rows of `labelled` (`url`, boolean `blocked`), sampled by hash.

    Rows with a null are dropped, and class weights are balanced. With no rows, every score is 0.5,
    which is allowed at the default threshold.
    """
    examples = labelled.dropna(subset=["url", "blocked"]).select(
        *_parse_host_and_path(), col("blocked").cast("int")
    )
    sample = (
        examples.distinct()
        .orderBy(xxhash64("host", "path", "blocked"))
        .limit(max_rows)
        .collect()
    )
    labels = np.array([row.blocked for row in sample], np.int64)
    features = _extract_ngram_features(
        [row.host for row in sample], [row.path for row in sample]
    )
    return UrlModel(
        fit_logistic(
            features, labels, len(labels) / 2 / np.bincount(labels)[labels], penalty
        )
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each `url` in `pages`, adding or replacing `host`, `path`, `rule`, `verdict` and `block_score`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lowercased, and the path runs from
    there to a `?` or `#`. Both are empty if the URL is null or has no `://`. Such a URL has no n-grams,
    so its score depends only on the intercept.

    The longest matching rule determines the verdict, and `rule` holds its host and path. Ties go to the
    longer host, then to the block rule. If no rule matches, `rule` is null and the URL is blocked if its
    score exceeds `threshold`. Keep `rules` to a short list of overrides: they are embedded in the query
    plan and all are checked for every URL. URLs are classified independently, without truncation or a
    shuffle, so duplicates are preserved and empty input produces empty output.
    """

    def predict_block_scores(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return model.block_scores(hosts, paths)

    host, path = _parse_host_and_path()
    rule = col("rule")
    score = arrow_udf(predict_block_scores, "double")("host", "path")
    fallback = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumns({"rule": _longest_matching_rule(rules), "block_score": score})
        .withColumns(
            {
                "rule": concat(rule["host"], rule["path"]),
                "verdict": coalesce(rule["verdict"], fallback),
            }
        )
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def matches_url(rule: Column) -> Column:
        host, suffix = (concat(lit("."), name) for name in (col("host"), rule["host"]))
        return host.endswith(suffix) & col("path").startswith(rule["path"])

    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_json = lit(json.dumps([asdict(rule) for rule in ranked]))
    return get(
        F.filter(
            from_json(
                rules_json, "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def _extract_ngram_features(hosts: list[str], paths: list[str]) -> SparseRows:
    """Hash host and path n-grams separately, scaling each part to roughly unit norm regardless of its length."""
    rows, columns, values = [], [], []
    for part_index, texts in enumerate((hosts, paths)):
        padded = [f"^{text.lower()}$" for text in texts]
        lengths = np.array([len(text) for text in padded], np.int64)
        row_indices = run_indices(lengths)
        characters = code_points("".join(padded)).astype(np.uint64) * 2 + part_index
        for length in GRAM_LENGTHS:
            ngram_hashes = hash_ngrams(characters, length)
            starts = np.flatnonzero(
                row_indices[: len(ngram_hashes)] == row_indices[length - 1 :]
            )
            rows.append(row_indices[starts])
            columns.append((ngram_hashes[starts] % N_FEATURES).astype(np.int64))
            values.append(1 / np.sqrt(len(GRAM_LENGTHS) * lengths[rows[-1]]))
    return SparseRows(
        *map(np.concatenate, (rows, columns, values)), (len(hosts), N_FEATURES)
    )
