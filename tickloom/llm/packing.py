"""Pack documents, in order, into token sequences of bounded length.

Sequence boundaries are chosen by dynamic programming to minimize padding plus the penalties for splitting documents.
Packing runs on blocks of consecutive documents. Blocks depend only on the data, not on partitioning or core count.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    lpad,
    octet_length,
    unhex,
)

from tickloom.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from tickloom.llm.batches import iter_bounded_slices, map_batches
from tickloom.llm.corpus import (
    DOC_ORDER_COLUMNS,
    select_with_order_keys,
    total_bytes,
    uniform,
)
from tickloom.llm.word_encoder import WordTokenizer
from tickloom.llm.word_table import MAX_TABLE_WORDS, WordEncoder, WordTable
from tickloom.llm.words import TokenizedTexts, byte_lookup_table

PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, padding long, ids binary"

SENTENCE_TERMINATORS = byte_lookup_table(b".!?")

MAX_BLOCKS = 100_000
SAMPLES_PER_BLOCK = 8
TEXT_AT_ONCE = 5 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Sequences hold at most `length` tokens, and `end_id` is appended to every document.

    Each padding token costs 1, and a cut between documents is free. A cut at a sentence or line boundary costs
    `sentence_penalty`. Sentences longer than `length / 16` tokens may also be cut at multiples of that step, at a
    cost of `forced_penalty`. Only the last sequence in each block of about `block_bytes` of text can be short
    because the input ran out.
    """

    length: int = 4096
    end_id: int = 2
    sentence_penalty: int = 32
    forced_penalty: int = 128
    block_bytes: int = 4 << 20
    table_words: int = MAX_TABLE_WORDS


def pack(
    docs: DataFrame, tokenizer_file: Path | str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece, with schema `PIECES_SCHEMA`.

    A piece holds `length` of the document's `doc_tokens` tokens, beginning at `start`, as little-endian 32-bit `ids`.
    It is placed at `offset` in its sequence. `padding` is that sequence's unused capacity, or 0 if its length is a
    power of two. Sequence ids increase with `doc_id` but are not contiguous. Rows with a null id come last,
    duplicate rows are each packed, and a null or empty text produces only the end token.

    Raises `ValueError` unless the tokenizer encodes whitespace-separated words independently.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    WordTokenizer(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    texts = select_with_order_keys(docs, col("doc_id").cast("long"))

    def create_encoder() -> WordEncoder:
        return WordTokenizer(tokenizer_broadcast.value)

    word_table = WordTable.of(
        texts,
        lambda column: TokenizedTexts(column).as_arrow(),
        create_encoder,
        config.table_words,
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder, next_id = None, 0
        for chunk in _iter_block_chunks(batches, 2 * config.block_bytes):
            encoder = encoder or create_encoder()
            first_id = max(next_id, chunk["block"][0].as_py() << 32)
            columns = _pieces(
                chunk["doc_id"],
                *_tokenize(chunk["text"], word_table, encoder, config.end_id),
                config,
            )
            columns["sequence_id"] += first_id
            next_id = columns["sequence_id"][-1] + 1
            yield list(columns.values())

    blocks = (
        _assign_blocks(texts, config.block_bytes)
        .repartition("block")
        .sortWithinPartitions("block", *DOC_ORDER_COLUMNS)
    )
    return map_batches(
        blocks.select("block", "doc_id", "text"), pack_blocks, PIECES_SCHEMA
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts among the ascending `positions`, from first to last, at most `max_length` apart.

    cost[j] = penalties[j] + min(cost[i] + max_length - (positions[j] - positions[i])) over all i within range. A
    monotonic queue holds those i in ascending order of cost[i] + positions[i], so each is pushed and popped once.
    Ties are broken in favor of later cuts.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[queue[0][1]] < positions[index] - max_length:
            queue.popleft()
        min_value, predecessors[index] = queue[0]
        value = min_value + max_length + penalties[index]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _assign_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Range-partition texts into numbered blocks of similar size, using boundaries from a byte-weighted sample."""
    corpus_bytes = max(total_bytes(texts), 1)
    num_blocks = min(ceil(corpus_bytes / block_bytes), MAX_BLOCKS)
    sample_probability = octet_length("text") * (
        SAMPLES_PER_BLOCK * num_blocks / corpus_bytes
    )
    # Big-endian encoding with the sign bit flipped makes byte order match numeric order.
    sort_key = unhex(
        concat(
            *(
                lpad(F.hex(col(name).bitwiseXOR(-(2**63))), 16, "0")
                for name in DOC_ORDER_COLUMNS
            )
        )
    )
    weight = greatest(sample_probability, lit(1.0)).alias("weight")
    sampled_keys = texts.filter(
        uniform(*DOC_ORDER_COLUMNS) < sample_probability
    ).select(sort_key.alias("key"), weight)
    sample = sampled_keys.distinct().toArrow().sort_by("key")
    filled_blocks = np.cumsum(sample["weight"].to_numpy()) // SAMPLES_PER_BLOCK
    boundaries = _to_sort_keys(sample["key"])[1:][
        np.diff(filled_blocks, prepend=0)[:-1] > 0
    ]
    boundaries_broadcast = texts.sparkSession.sparkContext.broadcast(boundaries)

    def get_block_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(boundaries_broadcast.value, _to_sort_keys(keys), "right")
        )

    return texts.withColumn("block", arrow_udf(get_block_ids, "long")(sort_key))


def _to_sort_keys(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(column)[0].view("S16")


def _iter_block_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield each block's documents. Blocks over `max_bytes` are split into chunks, independent of batch boundaries."""
    slices, current_block, chunk_bytes = [], None, 0
    for batch in batches:
        start_row = 0
        text_sizes = pc.binary_length(batch["text"]).to_pylist()
        for row, (row_block, row_bytes) in enumerate(
            zip(batch["block"].to_pylist(), text_sizes, strict=True)
        ):
            if current_block is not None and (
                row_block != current_block or chunk_bytes > max_bytes
            ):
                yield pa.Table.from_batches([*slices, batch[start_row:row]])
                slices, start_row, chunk_bytes = [], row, 0
            current_block = row_block
            chunk_bytes = chunk_bytes + row_bytes + 1
        slices.append(batch[start_row:])
    if slices:
        yield pa.Table.from_batches(slices)


def _tokenize(
    texts: pa.ChunkedArray, word_table: WordTable, encoder: WordEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, the document offsets into them, and the sentence end positions."""
    results, base_offset = [], 0
    for words in (
        TokenizedTexts(texts[batch_slice])
        for batch_slice in iter_bounded_slices(texts, TEXT_AT_ONCE)
    ):
        encoded = words.as_arrow().dictionary_encode()
        ids, word_offsets = flatten_lists(
            word_table.lookup(encoded.dictionary, encoder).take(encoded.indices)
        )
        line_end_words = (
            np.searchsorted(
                words.ends, np.flatnonzero(words.data == ord("\n")), "right"
            )
            - 1
        )
        terminator_words = np.flatnonzero(
            SENTENCE_TERMINATORS[words.data[words.ends - 1]]
        )
        last_words = sorted_distinct(
            np.append(terminator_words, line_end_words[line_end_words >= 0])
        )
        doc_indices = np.searchsorted(words.offsets, last_words, "right") - 1
        # A document's last sentence ends after its end token.
        sentence_ends = (word_offsets[last_words + 1] + doc_indices)[
            last_words + 1 < words.offsets[doc_indices + 1]
        ]
        doc_offsets = word_offsets[words.offsets]
        results.append(
            (
                np.insert(ids, doc_offsets[1:], end_id),
                np.diff(doc_offsets) + 1,
                sentence_ends + base_offset,
            )
        )
        base_offset += len(ids) + len(words.counts)
    ids, doc_lengths, sentence_ends = map(np.concatenate, zip(*results, strict=True))
    return ids, lengths_to_offsets(doc_lengths), sentence_ends


def _pieces(
    doc_ids: pa.ChunkedArray,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    config: PackingConfig,
) -> dict:
    natural_cuts = np.sort(np.append(doc_offsets, sentence_ends))
    step = max(config.length // 16, 1)
    step_counts = (np.diff(natural_cuts) - 1) // step
    forced_cuts = np.repeat(natural_cuts[:-1], step_counts) + step * concat_ranges(
        np.ones_like(step_counts), step_counts
    )
    cut_groups = [doc_offsets, sentence_ends, forced_cuts]
    positions = np.concatenate(cut_groups)
    penalties = np.repeat(
        [0, config.sentence_penalty, config.forced_penalty],
        [len(group) for group in cut_groups],
    )
    order = np.argsort(positions)
    cuts = np.array(
        find_optimal_cuts(
            positions[order].tolist(), penalties[order].tolist(), config.length
        )
    )

    boundaries = np.union1d(cuts, doc_offsets)
    doc_indices, sequence_ids = (
        np.searchsorted(offsets, boundaries[:-1], "right") - 1
        for offsets in (doc_offsets, cuts)
    )
    sequence_lengths = np.diff(cuts)[sequence_ids]
    return {
        "doc_id": doc_ids.take(doc_indices),
        "start": boundaries[:-1] - doc_offsets[doc_indices],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_offsets)[doc_indices],
        "sequence_id": sequence_ids,
        "offset": boundaries[:-1] - cuts[sequence_ids],
        "padding": np.where(
            sequence_lengths & (sequence_lengths - 1),
            config.length - sequence_lengths,
            0,
        ),
        "ids": to_binary_array(ids.astype("<u4"), boundaries),
    }
