"""Token counts of a corpus for every context limit, from an exact histogram of encoded lengths.

Documents are encoded once and counted by length. The histogram is tiny next
to the corpus, and sums over its longer lengths answer how many documents and
tokens there are, which share fits a limit, and what truncation would leave.
"""

from __future__ import annotations

import base64
import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that runs on for so long that the split pattern would fail on it, without the separators that only Python counts in.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def encoder(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The encoding of a ranks file: a base64 token and its rank on each line."""
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def token_count(text: str | None, encoding: tiktoken.Encoding, spaces: tiktoken.Encoding) -> int:
    """The tokens of a text; ``spaces`` encodes white space in one piece.

    Very long white space is encoded apart from the text around it, split where
    the pattern splits it too: before its last character, which may belong to
    the next word.
    """
    if not text:
        return 0
    count, start = 0, 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        count += len(encoding.encode_ordinary(text[start:space.start()])) + len(spaces.encode_ordinary(text[space.start():end]))
        start = end
    return count + len(encoding.encode_ordinary(text[start:]))


def length_histogram(documents: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``length`` in tokens and the number of ``documents`` that have it.

    Needs ``text``; other columns are ignored. Null and empty texts have
    length 0; texts of any length count, also with very long white space. The file is read where the job is started, by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, spaces, lengths = encoder(ranks), encoder(ranks, r"\s+"), Counter()
        for batch in batches:
            lengths.update(token_count(text, encoding, spaces) for text in batch.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(lengths.keys(), pa.int64()), pa.array(lengths.values(), pa.int64())],
                                         ["length", "documents"])

    return (documents.select("text").mapInArrow(count, "length long, documents long")
            .groupBy("length").agg(F.sum("documents").alias("documents")))


def context_limits(histogram: DataFrame, band: int = 1024) -> DataFrame:
    """What a context limit of each occurring ``length`` means for the corpus.

    ``documents`` and ``tokens`` have exactly this length; ``longer_documents``
    and ``longer_tokens`` are beyond it; ``fitting_share`` is the share of
    documents that fit, so the first row with at least q is the q-quantile of
    the lengths; ``truncated_tokens`` is what remains of all tokens when every
    document is cut at the limit. Between two rows all of these stay the same,
    but for ``truncated_tokens``, which grows by ``longer_documents`` a token.
    Lengths are summed in bands of ``band`` tokens, then within their band.
    """
    rows = (histogram.withColumn("tokens", F.col("length") * F.col("documents"))
            .withColumn("band", F.floor(F.col("length") / band)))
    beyond = (1, Window.unboundedFollowing)
    bands = rows.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    later, everything = Window.orderBy("band").rowsBetween(*beyond), Window.partitionBy()
    zero = F.lit(0)
    bands = bands.select("band", F.coalesce(F.sum("d").over(later), zero).alias("later_d"),
                         F.coalesce(F.sum("t").over(later), zero).alias("later_t"),
                         F.sum("d").over(everything).alias("all_d"), F.sum("t").over(everything).alias("all_t"))
    inside = Window.partitionBy("band").orderBy("length").rowsBetween(*beyond)
    longer_d = F.coalesce(F.sum("documents").over(inside), zero)
    longer_t = F.coalesce(F.sum("tokens").over(inside), zero)
    return (rows.withColumn("in_d", longer_d).withColumn("in_t", longer_t).join(bands, "band")
            .withColumn("longer_documents", F.col("later_d") + F.col("in_d"))
            .withColumn("longer_tokens", F.col("later_t") + F.col("in_t"))
            .select("length", "documents", "tokens", "longer_documents", "longer_tokens",
                    (1 - F.col("longer_documents") / F.col("all_d")).alias("fitting_share"),
                    (F.col("all_t") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents"))
                    .alias("truncated_tokens")))
