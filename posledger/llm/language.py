"""Language identification by compression.

A text is compressed once per language, each time with a zstandard raw-content
dictionary of that language's text; the language whose dictionary leaves the fewest
bytes wins. Only lower-cased words count. Texts are compressed in blocks that each
start from the dictionary alone, so a long text's own repetitions never drown the
dictionary's share. A prediction with too narrow a margin over the runner-up is rejected.

Dictionaries are learned from a bounded sample of labelled rows (``SAMPLES`` texts per
language, ``SAMPLE_CHARS`` of each, from anywhere in it); every text is judged whole.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posledger.llm.batches import map_texts

UNDETERMINED = "und"
#: Labelled texts per language from which a dictionary is made, and the characters taken of each.
SAMPLES, SAMPLE_CHARS = 100, 300
#: Characters compressed at once.
BLOCK = 1000
#: Share of the winner's bytes by which the runner-up must be larger at least.
MARGIN = 0.001
WORDS = re.compile(r"[^\W\d_]+")


def words_only(text: str) -> str:
    return " ".join(WORDS.findall(text.lower()))


def learn(labelled: DataFrame) -> dict[str, bytes]:
    """A raw-content dictionary per language from columns ``doc_id``, ``text`` and ``lang``.

    Rows without a text or a language are left out. One text is drawn from each of
    ``SAMPLES`` hash buckets per language, so the driver gets a bounded sample whatever
    the number of rows, and the same one in any row order. The hash also says where in a
    text its characters are taken.
    """
    rows = (labelled.where("length(text) > 0 and lang is not null")
            .select("lang", "text", F.xxhash64(F.col("doc_id").cast("string")).alias("mixed")))
    drawn = rows.groupBy("lang", F.pmod("mixed", F.lit(SAMPLES)).alias("bucket")).agg(F.min("mixed").alias("mixed"))
    start = F.pmod(F.xxhash64("mixed"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    sample = (rows.join(F.broadcast(drawn.select("lang", "mixed")), ["lang", "mixed"], "left_semi")
              .select("lang", "mixed", F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).distinct())
    texts: dict[str, list[str]] = {}
    for row in sorted(sample.collect()):
        texts.setdefault(row.lang, []).append(row.text)
    return clean(texts)


def clean(texts: dict[str, list[str]]) -> dict[str, bytes]:
    """Dictionaries without shared lines and without samples that look mislabelled.

    A line found in several samples is boilerplate. Each half of a language's samples is
    judged by dictionaries of the other halves, and stays where its own language wins.
    """
    often = Counter(line for samples in texts.values() for t in samples for line in set(t.split("\n")))
    own = {lang: [words_only("\n".join(x for x in t.split("\n") if often[x] == 1)) for t in samples]
           for lang, samples in texts.items()}
    kept: dict[str, list[str]] = {lang: [] for lang in own}
    for half in (0, 1):
        judge = Classifier({lang: " ".join(samples[1 - half::2]).encode() for lang, samples in own.items()})
        for lang, samples in own.items():
            kept[lang] += [t for t in samples[half::2] if t and judge.languages[int(np.argmin(judge.sizes(t)))] == lang]
    return {lang: " ".join(kept[lang] or own[lang]).encode() for lang in own}


class Classifier:
    """Compressed sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = sorted(dictionaries)
        self.compressors = []
        for language in self.languages:
            content = dictionaries[language].ljust(8, b" ")  # shorter ones are no dictionaries
            parameters = zstandard.ZstdCompressionParameters.from_level(
                3, source_size=BLOCK, dict_size=len(content), min_match=3, strategy=zstandard.STRATEGY_GREEDY,
                write_content_size=False, write_checksum=False, write_dict_id=False)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=parameters)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))

    def sizes(self, words: str) -> np.ndarray:
        blocks = [words[i:i + BLOCK].encode() for i in range(0, len(words), BLOCK)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors])

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the margin is wide enough."""
        words = words_only(text or "")
        if not self.languages or not any(map(str.isalpha, words)):
            return UNDETERMINED, 0.0, False
        sizes = self.sizes(words)
        order = np.argsort(sizes, kind="stable")
        best = float(sizes[order[0]])
        margin = (float(sizes[order[1]]) - best) / best if len(order) > 1 else 1.0
        return self.languages[order[0]], min(1.0, 5 * margin), margin >= MARGIN


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``, judged from ``text`` alone.

    Text that is NULL or has no letter is ``und`` and not accepted. Ties go to the
    language first in alphabetical order and are not accepted.
    """
    def task():
        classifier = Classifier(dictionaries)

        def run(texts: list[str | None]) -> list:
            return list(map(list, zip(*map(classifier.predict, texts), strict=True)))
        return run

    return map_texts(docs, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                            T.StructField("accepted", T.BooleanType())], ["text"], task)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a quarter of them, by the CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def predictions(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    dictionaries = learn(docs.where(~held_out()).select("doc_id", "text", "lang"))
    return (identify(docs.select("doc_id", "text", held_out().alias("held_out")), dictionaries)
            .select("doc_id", "held_out", "lang_pred", "score", "accepted"))
