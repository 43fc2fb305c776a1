"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is the
product of its letters' vectors, rotated by their places; a text or a language is
the sum of its trigrams' vectors.  A text has the language whose sum points most
nearly the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.words import BLOCK_BYTES, mix, text_bytes

DIMENSIONS = 1024
#: Trigrams are turned into vectors in blocks of so many, which bounds memory.
_BLOCK = 8192

_letters = np.empty(0, dtype=bool)


def _is_letter(codes: np.ndarray) -> np.ndarray:
    global _letters
    if not len(_letters):
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)
    return _letters[codes]


def _letter_vectors(codes: np.ndarray) -> np.ndarray:
    """A fixed random vector of +1 and -1 for each code point."""
    words = mix(codes.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64), 5)
    return (np.unpackbits(words.view(np.uint8), axis=1).astype(np.int8) << 1) - 1


def trigram_vectors(trigrams: np.ndarray) -> np.ndarray:
    """Bind each trigram's letters, the first rotated by two places and the second by one."""
    letters = np.stack([trigrams >> 42, (trigrams >> 21) & 0x1FFFFF, trigrams & 0x1FFFFF])
    codes, place = np.unique(letters, return_inverse=True)
    vectors, place = _letter_vectors(codes), place.reshape(letters.shape)
    return np.roll(vectors, 2, axis=1)[place[0]] * np.roll(vectors, 1, axis=1)[place[1]] * vectors[place[2]]


def _trigrams(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts: first row, and for each (text, trigram) the text's row, the trigram and its count.

    Letters are lower-cased, and everything between two words counts as one blank.
    """
    held, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        upto = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        upto = min(rows, max(upto, row + 1))
        texts = [held[a:b].tobytes().decode("utf-8", "replace").lower()
                 for a, b in zip(offsets[row:upto], offsets[row + 1:upto + 1])]
        found = []
        for i, text in enumerate(texts):
            codes = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.int64)
            codes[~_is_letter(codes)] = 0
            codes = codes[(codes != 0) | np.concatenate(([True], codes[:-1] != 0))]
            if len(codes) < 3:
                continue
            trigrams, counts = np.unique(codes[:-2] << 42 | codes[1:-1] << 21 | codes[2:], return_counts=True)
            found.append((np.full(len(trigrams), i), trigrams, counts))
        if found:
            yield row, *(np.concatenate(x) for x in zip(*found))
        row = upto


def _bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's sum of vectors over the task's texts; every text weighs the same."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for row, texts, trigrams, counts in _trigrams(batch.column("text")):
            share = counts / np.bincount(texts, weights=counts)[texts]
            names, lang = np.unique(langs[row + texts].astype(str), return_inverse=True)
            for k, name in enumerate(names.tolist()):
                own, place = np.unique(trigrams[lang == k], return_inverse=True)
                weight = np.bincount(place, weights=share[lang == k])
                total = sums.setdefault(name, np.zeros(DIMENSIONS))
                for i in range(0, len(own), _BLOCK):
                    total += weight[i:i + _BLOCK].astype(np.float32) @ trigram_vectors(own[i:i + _BLOCK]).astype(np.float32)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))],
        names=["lang", "vector"])


def language_prototypes(docs: DataFrame) -> dict[str, np.ndarray]:
    """One vector for each language, of length 1, from rows of text and non-null lang.

    Tasks send one vector per language, which are added up before they are
    collected: as many numbers come back as there are languages times dimensions.
    """
    parts = docs.where("lang IS NOT NULL").select("text", "lang").mapInArrow(
        _bundled, "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("x"))
    found: dict[str, np.ndarray] = {}
    for lang, pos, x in sums.collect():
        found.setdefault(lang, np.zeros(DIMENSIONS))[pos] = x
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(found.items()) if v.any()}


def _compared(prototypes: dict[str, np.ndarray]):
    names = np.array([*prototypes, "und"], dtype=object)
    matrix = np.array([*prototypes.values()], dtype=np.float32).reshape(-1, DIMENSIONS).T

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = np.full(batch.num_rows, len(names) - 1)
            score = np.zeros(batch.num_rows)
            for row, texts, trigrams, counts in _trigrams(batch.column("text")):
                if len(names) == 1:
                    continue
                own, place = np.unique(trigrams, return_inverse=True)
                nearness = np.concatenate([trigram_vectors(own[i:i + _BLOCK]).astype(np.float32) @ matrix
                                           for i in range(0, len(own), _BLOCK)])
                dots = np.stack([np.bincount(texts, weights=counts * nearness[place, k])
                                 for k in range(len(names) - 1)], axis=1)
                # Vectors of different trigrams are all but orthogonal, which gives the text's length.
                length = np.sqrt(DIMENSIONS * np.bincount(texts, weights=counts.astype(float) ** 2))
                found = np.flatnonzero(length)
                best[row + found] = dots[found].argmax(axis=1)
                score[row + found] = np.clip(dots[found].max(axis=1) / length[found], 0, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"])
    return compare


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The language of every row's whole text: doc_id, lang_pred and score (cosine, 0 to 1).

    lang_pred is ``und`` with score 0 where the text is null or has no letter, and
    everywhere if there are no prototypes.  Of languages equally near, the first by
    name wins.  Equal texts get equal answers; other columns than doc_id and text
    are ignored.  An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _compared(prototypes), f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt without the fifth of documents held out for testing."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out: Column = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return identify_language(docs, language_prototypes(docs.where(~held_out))).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
