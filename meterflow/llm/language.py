"""Language identification by compression.

Each language has a zstandard dictionary of raw training text. A text is
compressed with every dictionary, and the language whose dictionary leaves the
fewest bytes is its own. Long texts are compressed in blocks, each afresh, so
every part is judged by the dictionary and not by what came before it. Case is
ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes of raw text in one language's dictionary.
DICTIONARY_BYTES = 64 << 10
#: Training documents drawn for each language at most.
MAX_DOCS_PER_LANGUAGE = 400
#: Characters that one training document adds at most, so that many documents share a dictionary.
MAX_EXCERPT = 250
#: Languages that a model may hold; each takes about 1 MB of every worker that predicts.
MAX_LANGUAGES = 1000
#: A text is rejected if the best dictionary saves less than this share over the second best.
MIN_MARGIN = 0.005

#: How many times the texts needed are drawn at first, and the numbers that are drawn from.
_SPARE, _DRAWS = 4, 1 << 30
_BLOCK = 4096
_LEVEL = 9
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """``dictionaries``: raw dictionary content by language."""

    dictionaries: dict[str, bytes]

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        out = {}
        for lang, content in sorted(self.dictionaries.items()):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=_LEVEL)
            out[lang] = zstandard.ZstdCompressor(level=_LEVEL, dict_data=shared, write_content_size=False, write_checksum=False, write_dict_id=False)
        return out

    def predict(self, text: Column) -> Column:
        """A struct of lang, margin (0 to 1: the share of bytes saved over the second best) and rejected.

        Null texts, texts without letters and all texts of an empty model
        give ``und`` with margin 0, rejected. Equal sizes go to the language
        first in the alphabet.
        """
        model, made = self, {}

        @F.arrow_udf("struct<lang: string, margin: double, rejected: boolean>")
        def classify(texts: pa.Array) -> pa.Array:
            if not made:
                made.update(model.compressors())
            out = [best_language(made, t.as_py()) for t in texts]
            kind = pa.struct([("lang", pa.string()), ("margin", pa.float64()), ("rejected", pa.bool_())])
            return pa.array([{"lang": lang, "margin": m, "rejected": m < MIN_MARGIN} for lang, m in out], kind)

        return classify(text.cast("string"))


def best_language(compressors: dict[str, zstandard.ZstdCompressor], text: str | None) -> tuple[str, float]:
    if not compressors or not text or not _LETTER.search(text):
        return UNKNOWN, 0.0
    data = text.lower().encode()
    blocks = [data[i : i + _BLOCK] for i in range(0, len(data), _BLOCK)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
    second = sizes[1][0] if len(sizes) > 1 else len(data) + sizes[0][0]
    return sizes[0][1], 1.0 - sizes[0][0] / second


def fit(labelled: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES, max_docs: int = MAX_DOCS_PER_LANGUAGE) -> LanguageModel:
    """Learn one dictionary for each value of ``lang`` from (text, lang) rows.

    Each dictionary joins excerpts of different texts until it holds
    ``dictionary_bytes``. A hash of the text draws the texts, ``max_docs`` at
    most, and the place in each that its excerpt is taken from, so a header
    that all texts share doesn't fill the dictionary. Rows with a null or
    empty text or a null language teach nothing. More than ``MAX_LANGUAGES``
    languages are an error.
    """
    spark = labelled.sparkSession
    known = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("text <> '' and lang is not null")
    draw = F.xxhash64("text")
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(draw).alias("texts")).limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages to learn")
    # several times as many texts as are needed pass, whatever the language's size; only these are shuffled
    shares = spark.createDataFrame([(r.lang, _SPARE * max_docs / r.texts) for r in sizes], "learned string, share double")
    passed = known.join(F.broadcast(shares), F.col("lang") == F.col("learned")).where(F.pmod(draw, F.lit(_DRAWS)) < F.col("share") * _DRAWS)
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - MAX_EXCERPT + 1, F.lit(1))) + 1
    excerpt = F.substring("text", place.cast("int"), F.lit(MAX_EXCERPT))
    order = Window.partitionBy("lang").orderBy("draw", "text")
    drawn = (
        passed.select(F.lower(excerpt).alias("text"), "lang", draw.alias("draw"))
        .distinct()
        .withColumn("nth", F.row_number().over(order))
        .where(F.col("nth") <= max_docs)
    )
    size = F.sum(F.octet_length("text")).over(Window.partitionBy("lang").orderBy("nth"))
    enough = drawn.withColumn("before", size - F.octet_length("text")).where(F.col("before") < dictionary_bytes)
    texts: dict[str, list[str]] = {}
    for r in enough.orderBy("lang", "nth").collect():
        texts.setdefault(r.lang, []).append(r.text)
    return LanguageModel({lang: "\n".join(parts).encode()[:dictionary_bytes] for lang, parts in texts.items()})
