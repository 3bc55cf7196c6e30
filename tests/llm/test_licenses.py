"""Tests that the license scan matches a brute-force comparison of every passage with every template."""

import random
import re

import pytest

from tests.llm.made_up import (
    generate_words,
    apply_random_edits,
    table,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from wakeline.llm.license_texts import standard_texts
from wakeline.llm.licenses import read_templates, scan_licenses


def brute_force_max_dice(text_words: list[str], template_words: list[str]) -> float:
    """Return the maximum bigram Dice coefficient between `template_words` and any span of `text_words`."""
    bigrams = list(zip(text_words, text_words[1:]))
    template_bigrams = set(zip(template_words, template_words[1:]))
    max_dice = 0.0
    for start in range(len(bigrams)):
        span_bigrams, n_shared = set(), 0
        for bigram in bigrams[start:]:
            n_shared += bigram in template_bigrams and bigram not in span_bigrams
            span_bigrams.add(bigram)
            max_dice = max(
                max_dice, 2 * n_shared / (len(span_bigrams) + len(template_bigrams))
            )
    return max_dice


@pytest.mark.parametrize("min_dice", [0.6, 0.8, 1.0])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    # These licenses are synthetic.
    rng = random.Random(1)
    license_words = {
        f"L{n_words}": generate_words(rng, n_words) for n_words in (6, 11, 12, 30, 200)
    }
    texts = [
        apply_random_edits(rng, words, rng.randint(0, len(words) // 3))
        for words in [*license_words.values()] * 40
    ]
    texts += [
        words[offset:] for words in license_words.values() for offset in range(1, 6)
    ]
    texts += [
        generate_words(rng, 20) + text[1:-1] + generate_words(rng, 20)
        for text in texts[:100]
    ]
    texts += [
        words[:3] + words[3:5] * 150 + words[5:] + words[:4]
        for words in license_words.values()
    ]
    templates = {name: [" ".join(words)] for name, words in license_words.items()}
    results = scan_licenses(
        table(spark, enumerate(map(" ".join, texts))), templates, min_dice
    ).collect()
    for row in results:
        best_match = max(
            (brute_force_max_dice(texts[row.doc_id], words), name)
            for name, words in license_words.items()
        )
        assert (row.dice, row.license) == (
            best_match if best_match[0] >= min_dice else (None, None)
        )
    assert 0 < sum(row.license is None for row in results) < len(texts) == len(results)


def test_detects_notices_in_sentences_lines_and_wrapped_paragraphs(spark, capsys):
    expected = {
        "Copyright 2020 Nobody. ALL RIGHTS RESERVED. Ask before you copy it.": [
            "LicenseRef-AllRightsReserved"
        ],
        "A first line\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "# Licensed under the Apache\n# License, Version 2.0\n#\n# "
        + "a b c d e f g h": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "The MIT campus has no licensed bar, and all tables are reserved.": [],
    }
    scanned_df = scan_licenses(table(spark, enumerate(expected)))
    assert dict(scanned_df.select("text", "licenses").collect()) == expected
    scanned_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "InArrow", "Join")
    )


def test_detects_notice_within_sentence_and_returns_verbatim_evidence(spark):
    expected = {
        "İzmir's 𝒜 map, (Licensed  under CC BY-SA 4.0) by its makers": (
            "CC-BY-SA-4.0",
            "Licensed  under CC BY-SA 4.0",
        ),
        "© 2020 Nobody Ltd | all rights reserved | contact": (
            "LicenseRef-AllRightsReserved",
            "all rights reserved",
        ),
        "This work is licensed under the GPL": (None, None),
        "Our bar is licensed under the laws of the town, and reserved for all": (
            None,
            None,
        ),
    }
    results = scan_licenses(table(spark, enumerate(expected))).collect()
    assert {row.text: (row.license, row.evidence) for row in results} == expected


def test_detects_standard_texts_in_long_files_without_matching_similar_licenses(spark):
    # The content surrounding the licenses is synthetic.
    code = " ".join(generate_words(random.Random(3), 2_000))
    names, texts = zip(*standard_texts().items())
    headers = [
        text.replace("COPYRIGHT HOLDER", "GOOD PEOPLE OF NOWHERE").replace(
            "\n", "\n * "
        )
        for text in texts
    ]
    files = [
        f"{code}\n\n/* (c) 2020 Nobody\n * {header}\n */\n{code}" for header in headers
    ]
    *single_license_rows, combined_row = (
        scan_licenses(table(spark, enumerate([*files, "\n".join(files)])))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in single_license_rows] == [[name] for name in names]
    assert min(row.dice for row in single_license_rows) > 0.95
    assert combined_row.licenses == sorted(names)


def test_detects_license_with_modified_first_or_last_words_in_long_file(spark):
    preamble = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.
    The ASF licenses this file to You"""
    headers = [
        ("Apache-2.0", standard_texts()["Apache-2.0"].replace("Licensed", preamble, 1))
    ]
    # The replacement words and the content surrounding the licenses are synthetic.
    headers += [
        (name, re.sub(r"^\w+|\w+\W*$", "other", text))
        for name, text in standard_texts().items()
    ]
    code = " ".join(generate_words(random.Random(4), 300))
    files = [
        f"{code}\n\n# " + header.replace("\n", "\n# ") + f"\n\n{code}"
        for _, header in headers
    ]
    results = scan_licenses(table(spark, enumerate(files))).orderBy("doc_id").collect()
    assert [row.licenses for row in results] == [[name] for name, _ in headers]
    for row in results:
        text_words, template_words = (
            re.findall(r"[^\W_]+", content.lower())
            for content in (row.text, standard_texts()[row.license])
        )
        assert row.dice == brute_force_max_dice(text_words, template_words)


def test_span_matches_notice_only_if_it_contains_license_name(spark):
    expected = {
        "Our maps are all available under the MIT License to those who ask": ["MIT"],
        "We hear that this work is in the museum of the town": [],
        "Note that this work is licensed under the Unlicense by its makers": [
            "Unlicense"
        ],
    }
    assert (
        dict(
            scan_licenses(table(spark, enumerate(expected)))
            .select("text", "licenses")
            .collect()
        )
        == expected
    )


def test_template_from_directory_matches_regardless_of_formatting(spark, tmp_path):
    # This license is synthetic.
    words = generate_words(random.Random(2), 3_000)
    (tmp_path / "Made-Up-1.0.txt").write_text(" ".join(words))
    reformatted_text = "Copyright 2020 Nobody\n\n" + "".join(
        word.upper() + " .\n\n"[: 1 + len(word) % 5] for word in words
    )
    (row,) = scan_licenses(
        table(spark, [(1, reformatted_text)]), read_templates(spark, str(tmp_path))
    ).collect()
    assert (row.license, row.dice) == ("Made-Up-1.0", pytest.approx(1, abs=0.001))


def test_handles_edge_case_rows(spark):
    templates = {
        "B": ["free for all"],
        "A": ["Free for all!"],
        "C": ["free for some of us"],
        "D": ["free", ""],
    }
    rows = [
        (1, None),
        (2, ""),
        (3, "free"),
        (4, "Some word.\n" * 200_000 + "free for all"),
    ]
    rows += [(None, "free for all\nfree for some of us")] * 2
    results = check_and_drop_conflicting_columns(
        scan_licenses(with_conflicting_columns(table(spark, rows)), templates)
    )
    assert sorted(
        (row["doc_id"] or 0, row["license"], row["evidence"], row["licenses"])
        for row in results
    ) == [
        *[(0, "C", "free for some of us", ["A", "C"])] * 2,
        *[(doc_id, None, None, []) for doc_id in (1, 2, 3)],
        (4, "A", "free for all", ["A"]),
    ]
    assert (
        scan_licenses(table(spark, rows[:3]), {}).where("license IS NULL").count() == 3
    )
