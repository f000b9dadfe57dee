"""Quality rules: word counts and repeats, and how well a public tokeniser's vocabulary fits a text.

How many characters a token covers, how many tokens fall back to single bytes and how evenly the
tokens are used (their entropy) depends on the language and, for entropy, on the length.  Prose of
one language and length lies close together in all three; symbol soup, tables of fragments, shouting
and text in another language than stated do not.  The middle and the spread of each measure are
taken from the corpus itself, by language and length; where these have few documents, from a wider range of
lengths, and then from texts of the same kind of script.  Documents are rejected far out on the bad side:
few characters a token, many single bytes, little entropy.  The spread is that of the good side, which junk
does not widen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from eddy.llm.word_tokens import WordTokens, flat
from eddy.llm.words import Slice, ngram_hashes, slices
from eddy.session import run_dir


#: Distance from the middle at which a document is rejected, in standard deviations of its group.
WIDTH = 5.0
#: Least such distance: characters a token, share of byte tokens, bits of entropy.
LEAST_WIDTH = {"chars_per_token": 0.1, "byte_share": 0.1, "token_entropy": 0.2}
#: Documents that a band is taken from, at least, if a wider one can be had.
LEAST_DOCUMENTS = 30
#: Steps of length to either side that a band is taken from, narrowest first; after these, all lengths.
REACHES = (0, 1, 3)

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_SCHEMA = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_tokens long, chars_per_token double, byte_share double, token_entropy double, script long")
_encoders: dict[str, tuple[WordTokens, np.ndarray]] = {}


def _encoder(path: str) -> tuple[WordTokens, np.ndarray]:
    if path not in _encoders:
        model = SentencePieceProcessor(model_file=path)
        _encoders[path] = (WordTokens(lambda words: flat(model.encode(words, num_threads=1))),
                           np.array([model.is_byte(i) for i in range(model.get_piece_size())]))
    return _encoders[path]


def repeated_words(words: np.ndarray, width: int = 3) -> int:
    """Words inside ``width``-word windows that occur twice or more."""
    _, which, counts = np.unique(ngram_hashes(words, width), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1) if len(which) else which
    covered = np.zeros(len(words), dtype=bool)
    for k in range(width):
        covered[starts + k] = True
    return int(covered.sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _sums(part: Slice, marked: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(marked)))[part.offsets])


def _measure(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, is_byte = _encoder(path)
        for batch in batches:
            for part in slices(batch["text"]):
                numbers, words = encoder.numbers(part), part.hashes()
                inside = np.zeros(len(part.data) + 1, dtype=np.int8)
                inside[part.starts] += 1
                inside[part.ends] -= 1
                inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
                chars = _sums(part, inside & (part.data & 0xC0 != 0x80))
                scripts = np.rint(_sums(part, inside) / np.maximum(chars, 1)).astype(np.int64)
                symbols, rows = _sums(part, _SYMBOLS[part.data]), []
                for i in range(len(part)):
                    own = slice(part.bounds[i], part.bounds[i + 1])
                    tokens = encoder.tokens(numbers[own])
                    n = len(tokens)
                    counts = np.unique(tokens, return_counts=True)[1]
                    entropy = float(np.log2(n) - (counts * np.log2(counts)).sum() / n) if n else 0.0
                    rows.append((duplicate_lines(part.text(i)), repeated_words(words[own]), n, chars[i] / max(n, 1),
                                 float(is_byte[tokens].mean()) if n else 0.0, entropy))
                lines, repeats, tokens, fertility, shares, entropies = map(np.array, zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(part.first, len(part)), pa.array(np.diff(part.bounds)), pa.array(chars),
                     pa.array(symbols), pa.array(lines), pa.array(repeats), pa.array(tokens), pa.array(fertility), pa.array(shares),
                     pa.array(entropies), pa.array(scripts), batch["lang"].slice(part.first, len(part))],
                    names=[*(field.split()[0] for field in _SCHEMA.split(", ")), "lang"])
    return run


def _places(members: bool) -> Column:
    """The bands that a document counts for (``members``) or can be judged by, the narrowest level first."""
    places, level = [], 0
    for family in (F.concat(F.lit("language "), "lang"), F.concat(F.lit("script "), F.col("script").cast("string"))):
        for reach in (*REACHES, None):
            lengths = [F.lit(-1).cast("long")] if reach is None else [F.col("size") + k for k in (range(-reach, reach + 1) if members else [0])]
            places += [F.struct(F.lit(level).alias("level"), family.alias("family"), length.alias("size")) for length in lengths]
            level += 1
    return F.explode(F.array(*places)).alias("place")


def _bands(rows: DataFrame) -> DataFrame:
    """Middle and width of each measure by ``lang``, ``script`` and ``size``."""
    last = 2 * len(REACHES) + 1
    quartiles = [F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in LEAST_WIDTH]
    bands = rows.select(_places(True), *LEAST_WIDTH).groupBy("place").agg(F.count("*").alias("n"), *quartiles)
    bands = bands.where((F.col("n") >= LEAST_DOCUMENTS) | (F.col("place.level") == last)).select("place", *[
        F.struct(F.col(m)[1].alias("middle"), F.greatest(
            (F.col(m)[1] - F.col(m)[0] if m == "byte_share" else F.col(m)[2] - F.col(m)[1]) / 0.6745 * WIDTH, F.lit(least)).alias("width"))
        .alias(f"{m}_band") for m, least in LEAST_WIDTH.items()])
    groups = rows.select("lang", "script", "size").distinct().select("*", _places(False))
    return groups.join(bands, "place").groupBy("lang", "script", "size").agg(
        *[F.min_by(f"{m}_band", "place.level").alias(f"{m}_band") for m in LEAST_WIDTH])


def judge_quality(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per row of ``docs`` with all measures, ``base_failed`` and ``kept``.

    Words are split at ASCII white space.  ``word_chars`` counts the characters in words,
    ``n_symbols`` those among ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier one, ``n_repeat_words`` the words in three-word windows found more than once.
    ``base_failed`` marks texts of under 50 words or with more than half of them in such windows.
    ``kept`` is false for these and for texts below the band of their language and length.  Scripts are told
    apart by their bytes a character, for texts whose language has too few documents for a band.

    ``tokenizer_path`` is a sentencepiece model that every executor can read; by default
    ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.  Null and empty texts have no
    words and fail.  Null languages form a group of their own.  Repeated rows stay repeated; other
    columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    schema = _SCHEMA + ", lang string"
    measured = run_dir(docs.sparkSession, "text-measures")
    (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(lang_col, F.lit("")).alias("lang"))
     .mapInArrow(_measure(path), schema)
     .withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
     .withColumn("size", F.floor(2 * F.log2(F.greatest("word_chars", F.lit(1)))))
     .write.parquet(measured))
    rows = docs.sparkSession.read.parquet(measured)

    bands = _bands(rows.where("NOT base_failed"))
    outside = F.lit(False)
    for m in LEAST_WIDTH:
        worse = F.col(m) - F.col(f"{m}_band.middle") if m == "byte_share" else F.col(f"{m}_band.middle") - F.col(m)
        outside |= F.coalesce(worse > F.col(f"{m}_band.width"), F.lit(False))
    return (rows.join(bands, ["lang", "script", "size"], "left").withColumn("kept", ~F.col("base_failed") & ~outside)
            .select(F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "n_tokens", *LEAST_WIDTH))
