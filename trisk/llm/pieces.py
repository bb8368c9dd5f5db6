"""SentencePiece ids of whole texts, by way of a table of distinct words, and texts from ids.

A marked word is a word with the space markers before it. In the models served
here no piece goes on past the end of a marked word, so the ids of a text are
those of its words in order. The most frequent words of all texts are
segmented once, into a table that every task gets, and their ids are put back
by position. The table has a fixed number of rows. A rarer word is segmented
where it occurs, once per task: looking it up would mean to shuffle the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
# Words in the table, and characters of the longest one.
TABLE_WORDS, LONGEST = 1 << 17, 64
# Rarer words that a task remembers, and distinct words that it counts before it passes them on.
REMEMBERED, COUNTED = 1 << 17, 1 << 18


def words_are_separate(model: bytes) -> bool:
    """Whether the ids of a text are those of its marked words, one after the other.

    So it is for models that leave characters and spaces as they are, begin
    with a marker, and have no piece with a marker after another character.
    """
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = spec.normalizer_spec
    return (not rules.precompiled_charsmap and rules.add_dummy_prefix and rules.escape_whitespaces
            and not rules.remove_extra_whitespaces and not spec.trainer_spec.treat_whitespace_as_suffix
            and not any(MARKER in p.piece.lstrip(MARKER) for p in spec.pieces))


def marked_words(text: str) -> list[str]:
    """The marked words of a text in order, each without its first marker."""
    marked = text.replace(" ", MARKER)
    if marked.startswith(MARKER) or MARKER * 2 in marked:
        return [word[1:] for word in MARKED_WORD.findall(MARKER + marked)]
    return marked.split(MARKER) if marked else []


def segment(pieces: SentencePieceProcessor, word: str) -> bytes:
    """Ids of one marked word, as bytes of 32-bit numbers."""
    ids = pieces.encode(word) if word else [pieces.piece_to_id(MARKER)]
    return np.array(ids, np.int32).tobytes()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def rows() -> pa.RecordBatch:
        short = {word: n for word, n in counts.items() if len(word) <= LONGEST}
        return pa.RecordBatch.from_arrays([pa.array(short.keys(), pa.string()), pa.array(short.values(), pa.int64())],
                                          names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(marked_words(text.as_py() or ""))
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
    yield rows()


def _segment(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        ids = [segment(pieces, word.as_py()) for word in batch.column("word")]
        yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary())], names=["word", "ids"])


def word_table(docs: DataFrame, model: bytes, text: str = "text", size: int = TABLE_WORDS) -> dict[str, bytes]:
    """The ``size`` most frequent marked words of all texts with their ids, each segmented once."""
    counts = (docs.select(text).mapInArrow(_count, "word string, n bigint")
              .groupBy("word").agg(F.sum("n").alias("n")))
    frequent = counts.orderBy(F.desc("n"), "word").limit(size).select("word")
    return {r["word"]: bytes(r["ids"]) for r in
            frequent.mapInArrow(partial(_segment, model=model), "word string, ids binary").collect()}


def _encode(batches: Iterator[pa.RecordBatch], text: str, model: bytes,
            table: dict[str, bytes] | None) -> Iterator[pa.RecordBatch]:
    pieces, rare = SentencePieceProcessor(model_proto=model), {}

    def ids_of(content: str) -> bytes:
        if table is None:
            return np.array(pieces.encode(content), np.int32).tobytes()
        words = marked_words(content)
        found = list(map(table.get, words))
        for at, ids in enumerate(found):
            if ids is None:
                word = words[at]
                found[at] = rare.get(word)
                if found[at] is None:
                    found[at] = rare[word] = segment(pieces, word)
        if len(rare) > REMEMBERED:
            rare.clear()
        return b"".join(found)

    for batch in batches:
        encoded = [ids_of(t.as_py() or "") for t in batch.column(text)]
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
        kept = [name for name in batch.schema.names if name != "ids"]
        yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], ids], names=[*kept, "ids"])


def encode_texts(docs: DataFrame, model_file: str, text: str = "text", table_words: int = TABLE_WORDS) -> DataFrame:
    """Add ``ids``, the ids of every whole text as the SentencePiece library gives them.

    No begin or end ids are added. A null or empty text has no ids. A column
    named ``ids`` is replaced, all others stay. ``model_file`` is read where the job
    is started. Models whose pieces may go beyond a word encode each text as a whole.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    table = word_table(docs, model, text, table_words) if words_are_separate(model) else None
    schema = StructType([*[f for f in docs.schema if f.name != "ids"], StructField("ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(partial(_encode, text=text, model=model, table=table), schema)


def _decode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    pieces = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        texts = [pieces.decode(ids.as_py() or []) if ids.is_valid else None for ids in batch.column("ids")]
        kept = [name for name in batch.schema.names if name != "decoded"]
        yield pa.RecordBatch.from_arrays([*[batch.column(name) for name in kept], pa.array(texts, pa.string())],
                                         names=[*kept, "decoded"])


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text of every row's ``ids``; null for null ids. A column of that name is replaced."""
    with open(model_file, "rb") as file:
        model = file.read()
    schema = StructType([*[f for f in encoded.schema if f.name != "decoded"], StructField("decoded", StringType())])
    return encoded.mapInArrow(partial(_decode, model=model), schema)
