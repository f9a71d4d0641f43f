import random

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import (
    apply_random_edits,
    generate_low_quality_text,
    generate_prose,
    write_tables,
)
from tests.support import values
from tickloom.llm.queries import PACKING_TOKENIZER
from tickloom.llm.vocabularies import tokenizer_file


def test_pipeline_removes_injected_defects_and_packs_clean_documents_in_full(
    spark, tmp_path
):
    rng = random.Random(8)
    clean = [generate_prose(rng, 250) for _ in range(40)]
    unique_text = generate_prose(rng, 150)
    injected = [
        clean[0],
        apply_random_edits(rng, clean[1], 2) + " More.",
        f"{unique_text} {clean[2][:500]}",
        None,
    ]
    texts = [
        *clean,
        *injected,
        *(generate_low_quality_text(rng, 200, kind) for kind in range(12)),
    ]
    segments = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))

    expected_texts = dict(enumerate(clean[1:], 1)) | {40: clean[0], 42: unique_text}
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    expected_lengths = [
        (doc_id, len(tokenizer.encode(text, add_special_tokens=False)) + 1)
        for doc_id, text in expected_texts.items()
    ]
    assert (
        values(segments.groupBy("doc_id").sum("length"), "doc_id", "sum(length)")
        == expected_lengths
    )
