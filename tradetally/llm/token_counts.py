"""Exact token counts of texts of any length.

A huge document is encoded in overlapping chunks, so that memory stays bounded,
and the counts are spliced where both neighbours provably agree with the encoding
of the whole text. Tokenizers first split text into words with a pattern that only
looks ahead. So if a word starts at the same character in both chunks, everything
before it is right in the left chunk, whose words there end before the chunk does,
and everything after it is right in the right chunk. The start is taken only if the
next word's start agrees too, which keeps it clear of the left chunk's end. An
overlap is longer than any special string. When no start agrees, as inside a very
long word, the overlap is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradetally.llm.tables import table
from tradetally.llm.tokens import piece_encoder, tokenizer_path


def word_starts(tokenizer, text: str, base: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Encode ``text``, which starts at character ``base`` of its document.

    Returns where in the document each word starts, how many tokens of the chunk
    come before it, and the number of tokens.
    """
    encoding = tokenizer.encode(text, add_special_tokens=False)
    if not len(encoding):
        return np.zeros(0, int), np.zeros(0, int), 0
    words = np.array([-1 if word is None else word for word in encoding.word_ids])
    begins = np.array([begin for begin, _ in encoding.offsets]) + base
    # A special string is a word of its own.
    new = np.append(True, (words[1:] != words[:-1]) | (words[1:] < 0))
    first = np.flatnonzero(new)
    return begins[first], first, len(encoding)


def count_in_chunks(tokenizer, text: str, chunk: int, overlap: int) -> int:
    """The number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    starts, before, size = word_starts(tokenizer, text[:chunk], 0)
    begin, end, counted, skipped = 0, chunk, 0, 0
    while end < len(text):
        # counted: tokens before this chunk's first valid one; skipped: its tokens before that.
        width = overlap
        while True:
            next_begin = max(end - width, begin)
            next_end = max(next_begin, end) + chunk
            after = word_starts(tokenizer, text[next_begin:next_end], next_begin)
            common, left, right = np.intersect1d(starts, after[0], return_indices=True)
            # Both the start and the one that follows it must be the same in both chunks.
            agree = [k for k in range(len(common) - 1)
                     if left[k + 1] == left[k] + 1 and right[k + 1] == right[k] + 1
                     and before[left[k]] >= skipped and common[k] > next_begin]
            if agree:
                k = agree[-1]
                counted += int(before[left[k]]) - skipped
                skipped = int(after[1][right[k]])
                break
            if next_begin == begin:
                # The overlap reached back to the chunk's own start: go on with both as one.
                after = word_starts(tokenizer, text[begin:next_end], begin)
                break
            width *= 2
        (starts, before, size), begin, end = after, next_begin, next_end
    return counted + size - skipped


def token_count(text: Column | str, tokenizer: str, chunk: int = 32_768,
                overlap: int = 512) -> Column:
    """A column with the exact number of tokens of each whole text.

    Counts are the ``tokenizers`` library's own for the file ``tokenizer``, without
    begin, end or padding tokens. Null texts count like empty ones, as zero.
    """
    @F.arrow_udf("long")
    def counts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(tokenizer)
        for texts in columns:
            texts = texts.fill_null("")
            huge = pc.greater(pc.utf8_length(texts), chunk)
            found = [np.diff(ends, prepend=0)
                     for _, ends in encoder.encode(pc.if_else(huge, "", texts))]
            found = np.concatenate(found) if found else np.zeros(0, int)
            for k in np.flatnonzero(huge.to_numpy(zero_copy_only=False)):
                found[k] = count_in_chunks(encoder.tokenizer, texts[k].as_py(), chunk, overlap)
            yield pa.array(found, pa.int64())

    return counts(text)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    counted = table(spark, sf_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", tokenizer_path("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)
