import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    docs_from_texts,
    run_sql,
    write_tables,
)
from tests.support import assert_same_rows, data_folder
from tickloom.llm import queries, sql
from tickloom.llm.licenses import (
    LICENSE_NOTICES,
    LicenseNotice,
    LicenseScanner,
    normalise_text,
    scan_licenses,
)


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@given(
    st.lists(
        st.tuples(st.integers(0, 40), st.integers(0, 1), st.text(" exé", max_size=1)),
        max_size=4,
    )
)
def test_seeded_search_matches_brute_force(edits):
    phrase, text = (
        "gnu general public license",
        "see a gnu general public license or so",
    )
    for pos, num_deleted, inserted in edits:
        text = text[:pos] + inserted + text[pos + num_deleted :]
    words = text.split()
    ngrams = [
        " ".join(words[start:end])
        for end in range(len(words) + 1)
        for start in range(end)
    ]
    min_distance = min(edit_distance(ngram, phrase) for ngram in ngrams)
    _, matches = LicenseScanner([LicenseNotice(phrase, "gpl", 2)]).scan(text)
    assert [match["edits"] for match in matches] == [min_distance] * (min_distance <= 2)
    assert all(
        edit_distance(normalise_text(text[match["start"] : match["end"]]), phrase)
        == min_distance
        for match in matches
    )


@pytest.mark.parametrize(
    "text",
    ["Apache License, Version 1.1", "CC BY-ND", "acc by nc", "under the MPL license"],
)
def test_ignores_other_licenses_and_partial_words(text):
    assert LicenseScanner(LICENSE_NOTICES).scan(text)[1] == []


def test_span_offsets_refer_to_original_text(spark):
    text = "Été 🙂 — released UNDER the\n  MIT Licence. (CC-BY-NC 4.0)"
    (row,) = scan_licenses(docs_from_texts(spark, [text])).collect()
    actual = [
        (notice.label, notice.word, text[notice.start : notice.end], notice.edits)
        for notice in row.notices
    ]
    assert actual == [
        ("mit", 4, "UNDER the\n  MIT Licence", 1),
        ("cc-by-nc", 8, "CC-BY-NC", 0),
    ]


def test_exact_matches_agree_with_reference_sql_and_fuzzy_matches_only_add_labels(
    spark, tmp_path
):
    texts = [
        "Apache Licnse Version 2; all rights reserved",
        "cc by nc_cc by nc under the MIT license",
        *EDGE_CASE_TEXTS,
    ]
    for sf_dir in (data_folder("sf0.01"), write_tables(spark, tmp_path, texts)):
        actual = queries.license_notices(spark, sf_dir)
        expected = run_sql(
            queries.read_documents(spark, sf_dir), sql.EXACT_LICENSE_NOTICES
        )
        assert_same_rows(actual, expected, ignore=["labels", "score"])
    rows = [collect_by_doc_id(actual)[doc_id][-2:] for doc_id in range(3)]
    assert rows == [("all-rights-reserved,apache-2", 1), ("cc-by-nc,mit", 1), ("", 0)]
