"""Byte-pair encoding as a streaming transducer, and its decoder.

A byte-pair encoding is fixed by which tokens may stand side by side: tokens
``a b`` stay apart exactly if no merge across their border comes before the
merges that close ``a`` and ``b``. So every prefix of a word has one last token,
found from the last tokens of shorter prefixes, and the word is read once from
left to right. A token is emitted as soon as every prefix end that later tokens
can still attach to (as many symbols back as the longest token has: the merge
list's sufficient lookahead) agrees on it. Memory does not grow with the word.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from benchlens.llm.arrow_text import WordCoder, list_column, text_slices
from benchlens.sources.tables import read_table

WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
NEVER = 1 << 60


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class BytePairModel:
    """Vocabulary and merges of a tokenizer file whose words end in a suffix (``</w>``).

    ``spec`` is the text of the JSON file. Each merge must make a token of its
    own, as trained merge lists do.
    """

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        model = parsed["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.pieces = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = self.ids[left], self.ids[right], self.ids[left + right]
            if whole in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.merges[a, b] = rank
            self.parts[whole] = (a, b, rank)
        self.symbols = str.maketrans({b: s for b, s in enumerate(byte_symbols())})
        self.lookahead = max(len(t.removesuffix(self.suffix)) for t in self.ids)
        self.split = regex.compile(WORD_PATTERN)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        # Remembered between words: which pairs stay apart, and the tokens of short words.
        self.fits: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens at one edge of ``token`` while it grows, each with the rank of the merge that ends it."""
        found, until = [(token, NEVER)], NEVER
        while token in self.parts:
            *halves, until = self.parts[token]
            token = halves[side]
            found.append((token, until))
        return found

    def side_by_side(self, a: int, b: int) -> bool:
        """Whether ``a`` followed by ``b`` stays so, rather than merging across their border."""
        known = self.fits.get((a, b))
        if known is None:
            known = not any(
                rank < a_until and rank <= b_until
                for x, a_until in self.edge(a, 1)
                for y, b_until in self.edge(b, 0)
                if (rank := self.merges.get((x, y))) is not None
            )
            if len(self.fits) > 300_000:
                self.fits.clear()
            self.fits[a, b] = known
        return known

    def word_tokens(self, word: str) -> Iterator[int]:
        """Token ids of one word, given as byte symbols, in order and as soon as they are final."""
        size, reach, ids, fits = len(word), self.lookahead, self.ids, self.fits
        last, before, done = [-1], [0], 0  # of the prefixes ending at done, done + 1, ...
        for end in range(1, size + 1):
            if end == size:
                word += self.suffix
            until = end if end < size else len(word)
            # Only one token fits here; most are short.
            for start in range(end - 1, (end - reach if end - done > reach else done) - 1, -1):
                token = ids.get(word[start:until])
                if token is None:
                    continue
                if start == 0:
                    break
                pair = (last[start - done], token)
                together = fits.get(pair)
                if together or together is None and self.side_by_side(*pair):
                    break
            last.append(token)
            before.append(start)
            if end - done >= 8 * reach:
                stable = self.agreed(before, range(end - reach + 1, end + 1), done)
                yield from self.path(last, before, stable, done)
                last, before, done = last[stable - done:], before[stable - done:], stable
        yield from self.path(last, before, size, done)

    @staticmethod
    def agreed(before: list[int], ends: range, done: int) -> int:
        """The last prefix end that the encodings of all prefixes ending in ``ends`` pass through."""
        live = set(ends)
        while len(live) > 1:
            furthest = max(live)
            live.remove(furthest)
            live.add(max(before[furthest - done], done))
        return live.pop()

    @staticmethod
    def path(last: list[int], before: list[int], end: int, done: int) -> list[int]:
        """Tokens between two prefix ends, in order."""
        found = []
        while end > done:
            found.append(last[end - done])
            end = before[end - done]
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """Token ids of a text: composed, lower-cased, cut into words, each word merged on its own."""
        found: list[int] = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                found.append(self.special[part])
                continue
            # One capital sigma has a context-dependent small form in Python only.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            for word in self.split.findall(part):
                tokens = self.words.get(word)
                if tokens is None:
                    tokens = [*self.word_tokens(word.encode("utf-8").decode("latin-1").translate(self.symbols))]
                    if len(self.words) > 200_000:
                        self.words.clear()
                    if len(word) <= self.lookahead:
                        self.words[word] = tokens
                found.extend(tokens)
        return found


class TextDecoder:
    """Turns token ids back into text piece by piece, holding back incomplete characters.

    ``spaced`` writes each token as the vocabulary spells it, with one blank
    between tokens (what a tokenizer file without a decoder section asks for).
    Otherwise byte symbols become bytes again and a word's end becomes a blank.
    """

    def __init__(self, pieces: dict[int, str], suffix: str, spaced: bool):
        self.begun, self.spaced = False, spaced
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        if spaced:
            self.table = {i: p.encode("utf-8") for i, p in pieces.items()}
        else:
            back = {s: b for b, s in enumerate(byte_symbols())}
            self.table = {
                i: bytes(back[c] for c in p.removesuffix(suffix)) + b" " * (p != suffix and p.endswith(suffix))
                if all(c in back for c in p.removesuffix(suffix)) else p.encode("utf-8")
                for i, p in pieces.items()
            }

    def feed(self, ids: list[int]) -> str:
        """Text that the next ids complete; unknown ids are passed over."""
        parts = [self.table[i] for i in ids if i in self.table]
        if not parts:
            return ""
        joined = (b" " if self.spaced else b"").join(parts)
        if self.spaced and self.begun:
            joined = b" " + joined
        self.begun = True
        return self.state.decode(joined)

    def finish(self) -> str:
        """What is left at the end (an incomplete character becomes a replacement mark); ready for the next text."""
        self.begun = False
        rest = self.state.decode(b"", final=True)
        self.state.reset()
        return rest


@lru_cache(maxsize=1)
def word_coder(spec: str) -> WordCoder:
    """The coder of a tokenizer file; tasks that share a Python process share it and the words it knows."""
    model = BytePairModel(spec)
    return WordCoder(lambda words: map(model.encode, words))


def encode_texts(df: DataFrame, spec: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``df`` with one more column: the token ids of each whole text.

    Null and empty texts give an empty list. All other columns and repeated
    rows stay; a column of the new name is replaced.
    """
    df = df.drop(ids)
    shared = df.sparkSession.sparkContext.broadcast(spec)
    place = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_coder(shared.value)
        for batch in batches:
            for row, data, offsets in text_slices(batch.column(place)):
                rows = batch.slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*rows.columns, list_column(*coder.ids(data, offsets))], [*rows.schema.names, ids])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode_ids(df: DataFrame, spec: str, ids: str = "token_ids", text: str = "decoded", spaced: bool = True, block: int = 65_536) -> DataFrame:
    """``df`` with one more column: the text of each list of token ids (see ``TextDecoder``); null gives an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(spec)
    place = df.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = BytePairModel(shared.value)
        decoder = TextDecoder(model.pieces, model.suffix, spaced)
        for batch in (whole.slice(row, 1000) for whole in batches for row in range(0, whole.num_rows, 1000)):
            lists, texts = batch.column(place), []
            values = lists.values.to_numpy(zero_copy_only=False)
            starts = np.asarray(lists.offsets)
            for row in range(len(lists)):
                a, b = (starts[row], starts[row + 1]) if lists[row].is_valid else (0, 0)
                fed = [decoder.feed(values[i: min(i + block, b)].tolist()) for i in range(a, b, block)]
                texts.append("".join([*fed, decoder.finish()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField(text, T.StringType())]))


def tokenizer_spec(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Text of a tokenizer file; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and return token count and digests of ids and decoded text."""
    spec = tokenizer_spec()
    encoded = encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), spec).drop("text")
    return decode_ids(encoded, spec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
