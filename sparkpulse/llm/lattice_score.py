"""Log-probability of documents under a subword lattice model.

The subword pieces come from an existing tokenizer. Their probabilities are
counted over the training documents, and a word's probability is the sum over
all its segmentations into pieces, from a forward recursion in log space. Each
distinct word is scored once for the whole corpus. Documents then look up the
few words that make up most text in a broadcast table, whose size is bounded,
and join the others.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log, log10

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpulse.llm.staging import staged
from sparkpulse.llm.words import text_bytes

END = "\n"  # the token after a document's last word; no word holds it
WORD_START = "▁"
# A word is frequent if it is at least this share of all tokens, so at most this many are.
FREQUENT = 1 << 17


def with_prefixes(pieces: dict[str, float]) -> dict[str, float | None]:
    """``pieces`` and all their prefixes; a prefix that is no piece has no score."""
    table: dict[str, float | None] = {piece[:n]: None for piece in pieces for n in range(1, len(piece))}
    return table | pieces


def word_probability(word: str, pieces: dict[str, float | None], bytes_of: dict[int, float]) -> float:
    """Natural log of the summed probability of all segmentations of ``word``.

    ``pieces`` comes from ``with_prefixes``. A character that is no piece
    itself is spelled with the byte pieces.
    """
    marked = WORD_START + word
    size, find = len(marked), pieces.get
    arriving: list[list[float]] = [[] for _ in range(size + 1)]
    arriving[0].append(0.0)
    for start, terms in enumerate(arriving):
        reach = terms[0]
        if len(terms) > 1:
            top = max(terms)
            reach = top + log(sum([exp(t - top) for t in terms]))
        if start == size:
            return reach
        letter = marked[start]
        if find(letter) is None:
            arriving[start + 1].append(reach + sum(bytes_of[b] for b in letter.encode("utf-8", "replace")))
        for end in range(start + 1, size + 1):
            score = find(marked[start:end], 0)
            if score:
                arriving[end].append(reach + score)
            elif score == 0:
                break


def _word_counts(docs: DataFrame) -> DataFrame:
    """Tokens with their count in training documents and in all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, training in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist()):
                tally = seen[bool(training)]
                tally.update(text.lower().split())
                tally[END.encode()] += 1
            for tally, share in zip(seen, (0, 1)):
                counts = pa.array(tally.values(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tally.keys(), pa.binary()).cast(pa.string()), counts, pa.array([share * n for n in tally.values()], pa.int64())],
                    ["word", "total", "trained"],
                )

    return docs.mapInArrow(run, "word string, total long, trained long").groupBy("word").agg(
        F.sum("total").alias("total"), F.sum("trained").alias("trained")
    )


def _piece_scores(words: DataFrame, model: bytes) -> tuple[dict[str, float], dict[int, float]]:
    """Log-probabilities of the tokenizer's pieces and byte pieces in the training words.

    One row per piece at most reaches the driver. Every piece counts once more
    than it was seen.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        tally: Counter = Counter()
        for batch in batches:
            names, counts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for name, pieces, n in zip(names, tokenizer.encode(names, num_threads=1), counts):
                for piece in [tokenizer.eos_id()] if name == END else pieces:
                    tally[piece] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array(tally.keys(), pa.int32()), pa.array(tally.values(), pa.int64())], ["piece", "n"]
        )

    seen = words.where("trained > 0").select("word", "trained").mapInArrow(run, "piece int, n long")
    counts = dict(seen.groupBy("piece").agg(F.sum("n")).collect())
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    size = tokenizer.vocab_size()
    total = log(sum(counts.values()) + size)
    score = [log(counts.get(i, 0) + 1) - total for i in range(size)]
    pieces, bytes_of = {}, {}
    for i in range(size):
        name = tokenizer.id_to_piece(i)
        if tokenizer.is_byte(i):
            bytes_of[int(name[3:-1], 16)] = score[i]
        elif not tokenizer.is_control(i) and not tokenizer.is_unknown(i):
            pieces[name] = score[i]
    pieces[END] = score[tokenizer.eos_id()]
    return pieces, bytes_of


def _scored_words(words: DataFrame, scores: dict[str, float], bytes_of: dict[int, float]) -> DataFrame:
    """Adds ``score``, the log10 probability of each word."""
    shared = words.sparkSession.sparkContext.broadcast((with_prefixes(scores), bytes_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, spelled = shared.value
        for batch in batches:
            found = [
                (pieces[END] if word == END else word_probability(word, pieces, spelled)) / log(10)
                for word in batch.column(0).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, "score"])

    return words.mapInArrow(run, "word string, total long, trained long, score double")


def _looked_up(docs: DataFrame, frequent: dict[bytes, tuple[int, float, float]]) -> DataFrame:
    """Sums over the frequent words of each document, and its other words with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            sums, words_left, counts_left, offsets = [], [], [], [0]
            for text in text_bytes(batch.column(1)):
                words = text.lower().split()
                words.append(END.encode())
                known, base, score = 0, 0.0, 0.0
                for word, n in Counter(words).items():
                    entry = table.get(word)
                    if entry is None:
                        words_left.append(word)
                        counts_left.append(n)
                    else:
                        known += n * entry[0]
                        base += n * entry[1]
                        score += n * entry[2]
                sums.append((len(words), known, base, score))
                offsets.append(len(words_left))
            if sums:
                others = pa.StructArray.from_arrays([pa.array(words_left, pa.binary()).cast(pa.string()), pa.array(counts_left, pa.int32())], ["word", "n"])
                columns = [pa.array(c, t) for c, t in zip(zip(*sums), (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), others)],
                    ["doc_id", "tokens", "known", "base", "score", "others"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, tokens long, known long, base double, score double, others array<struct<word:string,n:int>>"
    )


def score_documents(docs: DataFrame, tokenizer_file: str, training: str = "training") -> DataFrame:
    """Log10 probabilities of every text, learned from the rows where ``training`` is true.

    ``docs`` needs ``doc_id``, ``text`` and the boolean column ``training``;
    a null there keeps a row out of training, and other columns are ignored.
    ``tokenizer_file`` is a SentencePiece model that the driver can read; only
    its pieces are used. Tokens are the words between ASCII white space,
    lower-cased in A-Z, and one end. Returns per row ``doc_id``, ``tokens``,
    ``known_tokens`` (seen in training), ``train_tokens``, ``base_score``
    (word counts plus one) and ``score`` (the lattice model). Null and empty
    texts score their end alone; repeated rows score alike; without training
    rows every piece is equally likely.
    """
    with open(tokenizer_file, "rb") as file:
        model = file.read()
    keyed = docs.select(
        F.col("doc_id").cast("long"), "text", F.coalesce(F.col(training), F.lit(False)).alias("training"),
    )
    counts = staged(_word_counts(keyed), "word-counts")
    sums = counts.agg(F.sum("total").alias("total"), F.sum("trained").alias("trained"), F.count_if(F.col("trained") > 0).alias("distinct")).first()
    trained = sums.trained or 0
    norm = log10(trained + sums.distinct + 1)
    words = staged(_scored_words(counts, *_piece_scores(counts, model)), "scored-words")
    frequent = {
        r.word.encode(): (int(r.trained > 0), log10(r.trained + 1), r.score)
        for r in words.where(F.col("total") * FREQUENT >= (sums.total or 0)).collect()
    }

    # The row number is written with the row, so it stays the same for every later reader.
    found = staged(_looked_up(keyed, frequent).withColumn("row", F.monotonically_increasing_id()), "looked-up")
    rest = (
        found.select("row", F.inline("others")).join(words.drop("total"), "word").groupBy("row")
        .agg(F.sum(F.when(F.col("trained") > 0, F.col("n")).otherwise(0)).alias("_known"),
             F.sum(F.col("n") * F.log10(F.col("trained") + 1)).alias("_base"), F.sum(F.col("n") * F.col("score")).alias("_score"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return found.drop("others").join(rest, "row", "left").select(
        "doc_id", "tokens", plus("known", "_known").alias("known_tokens"),
        F.lit(trained).cast("long").alias("train_tokens"),
        (plus("base", "_base") - F.col("tokens") * F.lit(norm)).alias("base_score"), plus("score", "_score").alias("score"),
    )
