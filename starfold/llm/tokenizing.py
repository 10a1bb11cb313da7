"""Tokenize documents into one binary value of little-endian 32-bit token ids per row."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starfold.llm.corpus import (
    MIB,
    blocks,
    get_bytes_and_offsets,
    lengths_to_offsets,
    select_texts,
)
from starfold.llm.pretokens import chunks, encode_in_batches, load_tokenizer

ID_BYTES = 4

_BLOCK_BYTES = 12 * MIB
_PROBE = "It's 12.5%,  isn't it?\nÉté:\n\n(naïve)\t x_y. "

# Latin and Cyrillic letters that are safe under Unicode normalization and simple lowercasing.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įĴ-žЀ-џ"


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and its token ``ids``, terminated by ``end_id``.

    Each distinct word is encoded once per block of documents, which requires a tokenizer whose
    tokens never cross word boundaries. Null or empty text yields only ``end_id``.
    Duplicate rows and null ids are tokenized like any other row, and other columns are ignored.
    """
    encoder = WordEncoder.of(load_tokenizer(tokenizer_file))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(vars(encoder))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            ids = WordEncoder(**broadcast_state.value).encode(block["text"], end_id)
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids})

    return select_texts(docs).mapInArrow(encode_partition, "doc_id bigint, ids binary")


@dataclass(frozen=True)
class WordEncoder:
    """A tokenizer with an optional fast path that applies its merges to plain words via tiktoken.

    ``ends_word`` is a boolean mask, indexed by token id, that marks end-of-word tokens.
    """

    tokenizer: Tokenizer
    merges: tiktoken.Encoding | None = None
    ends_word: np.ndarray | None = None

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "WordEncoder":
        """Return the fastest encoder that matches ``tokenizer`` on a sample of letters and tokens."""
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        sample_tokens = [
            token.removesuffix(suffix) for token in sorted(vocabulary)[::20]
        ]
        probe = " ".join(
            [_PROBE, *sample_tokens, *[chr(code) * 2 for code in range(0x41, 0x460)]]
        )
        expected = [*tokenizer.encode(probe, add_special_tokens=False).ids, 0]
        candidates = [cls(tokenizer)]
        if suffix and set("".join(vocabulary)) == set(ByteLevel.alphabet()):
            candidates.insert(
                0, cls(tokenizer, *_to_tiktoken_encoding(vocabulary, suffix))
            )
        for encoder in candidates:
            (ids,) = encoder.encode(pa.array([probe]), 0).to_pylist()
            if np.frombuffer(ids, "<u4").tolist() == expected:
                return encoder
        raise ValueError("the tokenizer does not encode words independently")

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """Encode each text as a binary value of token ids terminated by ``end_id``."""
        terms = chunks(texts)
        ids_per_word = self._ids_of(terms.distinct).take(terms.index)
        starts = ids_per_word.offsets.to_numpy()[terms.starts]
        ids = np.insert(ids_per_word.values.to_numpy(), starts[1:], end_id).astype(
            "<u4", copy=False
        )
        byte_offsets = (ID_BYTES * (starts + np.arange(len(starts)))).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self.merges is None:
            return self._by_tokenizer(words)
        is_plain = pc.match_substring_regex(words, f"^ ?[{_PLAIN_LETTERS}]+$")
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_words = pc.utf8_lower(
            pc.ascii_ltrim_whitespace(words.filter(is_plain))
        ).dictionary_encode()
        positions = len(plain_words.dictionary) + np.cumsum(~is_plain) - 1
        positions[is_plain] = plain_words.indices.to_numpy()
        encoded = [
            self._by_merges(plain_words.dictionary),
            self._by_tokenizer(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(encoded).take(positions)

    def _by_tokenizer(self, words: pa.Array) -> pa.ListArray:
        id_lists = [
            encoding.ids for encoding in encode_in_batches(self.tokenizer, words)
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.uint32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, id_lists))), ids
        )

    def _by_merges(self, words: pa.Array) -> pa.ListArray:
        delimited_bytes, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise(words, " ", "")
        )
        ids = np.array(
            self.merges.encode_ordinary(delimited_bytes.tobytes().decode()), np.uint32
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.flatnonzero(self.ends_word[ids]) + 1), ids
        )


def _to_tiktoken_encoding(
    vocabulary: dict[str, int], suffix: str
) -> tuple[tiktoken.Encoding, np.ndarray]:
    """Convert a byte-level vocabulary to a tiktoken encoding and an end-of-word mask.

    Token ids become merge ranks, and the end-of-word ``suffix`` is replaced with a space.
    """
    # Printable bytes map to themselves; the rest map to code points starting at U+0100.
    printable = {code for code in map(ord, ByteLevel.alphabet()) if code < 256}
    codepoint_to_byte = dict(enumerate(sorted(set(range(256)) - printable), 256))
    ranks = {}
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, rank in vocabulary.items():
        ends_word[rank] = is_word_end = token.endswith(suffix)
        decoded = (
            token.removesuffix(suffix).translate(codepoint_to_byte) + " " * is_word_end
        )
        ranks[decoded.encode("latin-1")] = rank
    encoding = tiktoken.Encoding(
        "words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, ends_word
