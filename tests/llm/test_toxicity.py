"""Toxicity scoring tests. The insults are synthetic test data and are not directed at anyone."""

import math
import random
import zlib

import pytest

from tests.llm.corpora import docs_from_texts, generate_prose, write_tables
from tests.support import assert_same_rows, data_folder, values
from tickloom.llm import queries
from tickloom.llm.toxicity import Lexicon, TermMatcher, learn_lexicon, score_toxicity

TERMS = ["idiot", "loser", "trash", "ass", "moron*", "shut up"]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("You IDIOT!!", ["idiot"]),
        ("1d10t, id!ot and idiot$$$", ["idiot"] * 3),
        ("іdіоt ｉｄｉｏｔ id​iot", ["idiot"] * 3),
        ("1o$er l0s3r a55", ["loser", "loser", "ass"]),
        ("moronic oxymoron", ["moron*"]),
        ("Shut\n\tup.", ["shut up"]),
        ("a class of 455 passes idiotic closers", []),
        ("the trash-can is trash", ["trash"]),
        ("", []),
    ],
)
def test_matches_obfuscated_terms_and_ignores_benign_words(text, found):
    matcher = TermMatcher(TERMS, ["trash can"])
    assert [
        TERMS[term_index] for term_index in matcher.find(matcher.fold(text))
    ] == found


def test_scores_sum_term_weights_and_normalize_by_length(spark):
    texts = ["idiot loser idiot" + " word" * 297, "idiot" + " word" * 799, None]
    scored_df = score_toxicity(
        docs_from_texts(spark, texts), Lexicon({"idiot": 3.0, "loser": 2.0}, bias=-2.0)
    )
    assert values(scored_df, "score", order=["doc_id"]) == pytest.approx(
        [1 / (1 + math.exp(-x)) for x in (2, -1, -2)]
    )
    assert values(scored_df, "terms", order=["doc_id"]) == [
        ["idiot", "loser"],
        ["idiot"],
        [],
    ]


def generate_labelled_corpus() -> tuple[list[str], list[tuple]]:
    rng = random.Random(6)
    insults = [
        " ".join("zorg" + "".join(rng.choices("bcdfg", k=4)) for _ in range(3))
        for _ in range(200)
    ]
    texts = [
        f"{generate_prose(rng, 80)} {insults[doc_id] if doc_id % 7 == 0 else ''}"
        for doc_id in range(200)
    ]
    return texts, [(doc_id, 1, int(doc_id % 7 == 0)) for doc_id in range(200)]


def test_learns_shared_stem_from_single_occurrence_words(spark, tmp_path):
    folder = write_tables(spark, tmp_path, *generate_labelled_corpus())
    lexicon = learn_lexicon(
        queries.read_documents(spark, folder), queries.read_labels(spark, folder)
    )
    scored_df = score_toxicity(
        docs_from_texts(
            spark, ["Z0rgxx and zorgyy", generate_prose(random.Random(7), 300)]
        ),
        lexicon,
    )
    assert [score > 0.5 for score in values(scored_df, "score", order=["doc_id"])] == [
        True,
        False,
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts, labels = generate_labelled_corpus()
    flipped_labels = [
        (doc_id, 1, toxic if zlib.crc32(str(doc_id).encode()) % 5 else 1 - toxic)
        for doc_id, _, toxic in labels
    ]
    folders = [
        write_tables(spark, tmp_path / name, texts, rows)
        for name, rows in (("a", labels), ("b", flipped_labels))
    ]
    assert_same_rows(*(queries.toxicity_scores(spark, folder) for folder in folders))


def test_high_recall_and_low_false_positive_rate_on_held_out_sample(spark):
    folder = data_folder("sf0.1")
    scored_pdf = (
        queries.toxicity_scores(spark, folder)
        .join(queries.read_labels(spark, folder), "doc_id")
        .toPandas()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() > 0.9
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.01
