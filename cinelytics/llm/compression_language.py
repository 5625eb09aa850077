"""Telling the language of a text by how well texts of each language help to compress it.

Each language has a dictionary for zstandard: raw text of that language, to
which the compressor can refer back.  A text is cut into pieces, every piece is
compressed with every dictionary, and the language with the smallest sum is the
answer.  When the second language comes close, the answer can be refused.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cinelytics.llm.text import read_table, words

#: Training texts for each language, at most; which ones depends on a hash of their ids.
TEXTS_PER_LANGUAGE = 300
#: Size of a language's dictionary in bytes.
DICTIONARY_BYTES = 48 << 10
#: Pieces are compressed on their own, so that a long text refers to the dictionary rather than to itself.
PIECE_BYTES = 2 << 10
#: Effort that zstandard makes to find matches.
LEVEL = 6
#: What a text without letters, or a refused one, is said to be written in.
UNDETERMINED = "und"


def _normal(text: str) -> bytes:
    """The text in lower case without punctuation, which says nothing about the language."""
    return b" ".join(words(text.lower().encode()))


def fit_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary for each ``lang`` in ``docs`` (``doc_id``, ``text``, ``lang``), from a bounded sample of its texts.

    All texts of the sample give equal parts of a dictionary, so that no single long one
    fills it; where a text has more, a hash chooses the place that the part is taken from.
    Rows without text or language are left out.
    """
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "tie")
    share = DICTIONARY_BYTES // TEXTS_PER_LANGUAGE - 1
    start = F.pmod("tie", F.greatest(F.length("text") - share, F.lit(0)) + 1).cast("int") + 1
    sample = (
        docs.where("lang is not null and length(text) > 0")
        .withColumn("tie", F.xxhash64("text"))
        .select("lang", "doc_id", "tie", F.substring(F.col("text"), start, F.lit(share)).alias("text"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= TEXTS_PER_LANGUAGE)
        .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "text"))).alias("texts"))
    )
    return {r["lang"]: b" ".join(_normal(x["text"])[:share] for x in r["texts"]) for r in sample.collect()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.0) -> DataFrame:
    """The language of each row of ``docs``, judged by its whole ``text``.

    Returns ``row`` (a struct of all columns of ``docs``), ``lang_pred`` and ``score``: how
    many times smaller the text became than with the second-best dictionary, from 0
    (no difference) to 1.  A null text, one without a letter and one whose score is below
    ``least_margin`` are ``und``; so is every text if there are no dictionaries.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = []
        for lang, raw in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            compressors.append((lang, zstandard.ZstdCompressor(LEVEL, known, write_content_size=False, write_dict_id=False)))

        def judge(text: str | None) -> tuple[str, float]:
            if not text or not compressors or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            raw = _normal(text)
            pieces = [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
            (best, lang), *others = sorted((sum(len(c.compress(p)) for p in pieces), lang) for lang, c in compressors)
            score = 1 - best / others[0][0] if others else 1.0
            return (lang, score) if score >= least_margin else (UNDETERMINED, score)

        for batch in batches:
            judged = [judge(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([x for x, _ in judged], pa.string()), pa.array([x for _, x in judged], pa.float64())],
                names=["row", "lang_pred", "score"],
            )

    rows = docs.select(F.struct("*").alias("row"), "text")
    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``documents`` in ``folder``, learned from four fifths of them.

    ``held_out`` marks the fifth that nothing was learned from.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    dictionaries = fit_dictionaries(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), dictionaries).select(
        "row.doc_id", "row.held_out", "lang_pred", "score"
    )
