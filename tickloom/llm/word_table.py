"""Broadcast lookup table of token ids, so each frequent word in a corpus is encoded only once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from tickloom.llm.arrays import combine_chunks
from tickloom.llm.batches import map_batches, stored
from tickloom.sources.scratch import temporary_folder

MAX_TABLE_WORDS = 1_000_000
MAX_TABLE_WORD_LENGTH = 32
BATCHES_PER_AGGREGATION = 32

# Maps a binary array of distinct words to lists of 32-bit token ids.
WordEncoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class WordTable:
    """Cached token ids for the most frequent words. Table size affects performance only, not the resulting ids."""

    entries: Broadcast

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        split_words: Callable[[pa.Array], pa.Array],
        encoder_factory: Callable[[], WordEncoder],
        max_words: int = MAX_TABLE_WORDS,
    ) -> "WordTable":
        """Count the words `split_words` extracts from `texts` and encode at most the top `max_words` in parallel.

        To reduce shuffle size, words seen only once in a group of `BATCHES_PER_AGGREGATION` batches are dropped
        from that group's partial counts.
        """

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for counts in batched(
                (split_words(batch["text"]).value_counts() for batch in batches),
                BATCHES_PER_AGGREGATION,
            ):
                words = combine_chunks(
                    pa.chunked_array(
                        count.field("values") for count in counts
                    ).dictionary_encode()
                )
                totals = np.bincount(
                    words.indices,
                    np.concatenate([count.field("counts") for count in counts]),
                )
                yield [
                    words.dictionary.filter(totals > 1),
                    totals[totals > 1].astype(np.int64),
                ]

        def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            encoder = None
            for batch in batches:
                encoder = encoder or encoder_factory()
                yield [batch["word"], encoder(batch["word"])]

        partial_counts = map_batches(
            texts.select("text"), count_words, "word binary, uses long"
        )
        short_words = partial_counts.filter(length("word") <= MAX_TABLE_WORD_LENGTH)
        with temporary_folder(texts.sparkSession, "words") as folder:
            word_counts = stored(
                short_words.groupBy("word")
                .agg(F.sum("uses").alias("uses"))
                .filter("uses > 1"),
                "uses",
                folder,
            )
            top_words = word_counts.filter(
                col("uses") >= _min_count_threshold(word_counts, max_words)
            ).select("word")
            top_words = top_words.repartition(
                texts.sparkSession.sparkContext.defaultParallelism
            )
            table = map_batches(
                top_words, encode_words, "word binary, ids array<int>", sized_by="word"
            ).toArrow()
        entries = combine_chunks(table["word"]).cast(pa.large_binary()), combine_chunks(
            table["ids"]
        ).cast(pa.list_(pa.int32()))
        return cls(texts.sparkSession.sparkContext.broadcast(entries))

    def lookup(self, words: pa.Array, encoder: WordEncoder) -> pa.Array:
        """Return token ids for each of the distinct `words`, falling back to `encoder` on a cache miss."""
        cached_words, cached_ids = self.entries.value
        match_indices = pc.index_in(cached_words, words)
        is_hit = match_indices.is_valid()
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        ids = pa.concat_arrays(
            [cached_ids.filter(is_hit), encoder(words.take(miss_indices))]
        )
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))


def _min_count_threshold(word_counts: DataFrame, max_words: int) -> int:
    """Return the smallest power-of-two count threshold that keeps at most `max_words` words."""
    histogram = (
        word_counts.groupBy(length(F.bin("uses")).alias("bits")).count().collect()
    )
    cumulative_words = 0
    for bits, n_words in sorted(histogram, reverse=True):
        cumulative_words += n_words
        if cumulative_words > max_words:
            return 2**bits
    return 1
