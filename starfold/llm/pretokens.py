"""Pre-tokenization: split texts into the units that BPE tokenizers encode independently."""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from starfold.llm.corpus import as_list, get_bytes_and_offsets, lengths_to_offsets
from starfold.llm.terms import Terms

# The pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PLAIN_WORD_PATTERN = r"^ ?\pL+$"
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z_]+\|>")
_ENCODE_BATCH_SIZE = 2048

# Byte class flags. A _GLYPH byte always ends a non-whitespace character, and an _OPENER byte
# always starts one. To keep special tokens intact, _STOP (punctuation) excludes the bytes they
# contain and _OPENER excludes the byte they start with.
_LETTER, _STOP, _GLYPH, _BLANK, _SPACE, _OPENER, _NEWLINE = (
    1 << bit for bit in range(7)
)
_BYTE_CLASS_PATTERNS = {
    _LETTER: rb"[A-Za-z]",
    _STOP: rb"[!-/:-@\[-^`{}~]",
    _GLYPH: rb"[!-~]",
    _BLANK: rb"[ \t\r\n]",
    _SPACE: rb" ",
    _OPENER: rb"[!-;=-~\xc3-\xe0\xe4-\xf4]",
    _NEWLINE: rb"\n",
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        flag
        for flag, pattern in _BYTE_CLASS_PATTERNS.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a ``tokenizers`` file with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not all(map(_SPECIAL_TOKEN_PATTERN.fullmatch, special_tokens(tokenizer))):
        raise ValueError(f"{path} has special tokens of another form than <|name|>")
    return tokenizer


def special_tokens(tokenizer: Tokenizer) -> list[str]:
    """Return the added tokens, which the tokenizer extracts before pre-tokenization."""
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def encode_in_batches(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[Encoding]:
    """Encode short texts in batches, single-threaded so the task uses only its own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        batch = as_list(texts.slice(start, _ENCODE_BATCH_SIZE))
        yield from tokenizer.encode_batch_fast(batch, add_special_tokens=False)


def chunks(texts: pa.Array) -> Terms:
    """Split texts at the pre-token boundaries that can be detected from adjacent bytes alone.

    Splits occur between a letter and punctuation, before whitespace, before a word's leading
    space, and after a single newline. Nearly every chunk is a single pre-token.
    """
    data, starts = get_bytes_and_offsets(texts)
    flags = np.frombuffer(bytearray(data).translate(_BYTE_CLASS_TABLE), np.uint8)
    # Don't treat one text's trailing space as the leading space of the next text's first word.
    flags[starts[starts < len(data)]] &= 0xFF ^ _OPENER
    is_boundary = np.zeros(len(data) + 1, bool)
    # The classes on either side of a boundary use adjacent bits, so one shift aligns all pairs.
    pair_flags = flags[1:] >> 1
    pair_flags &= flags[:-1]
    is_boundary[1:-1] = pair_flags & (_LETTER | _GLYPH)
    is_boundary[:-2] |= pair_flags & _SPACE > 0
    newlines = np.flatnonzero(flags[1:-1] >= _NEWLINE) + 1
    is_boundary[
        newlines[
            (flags[newlines - 1] & _GLYPH > 0) & (flags[newlines + 1] & _OPENER > 0)
        ]
        + 1
    ] = True
    is_boundary[starts] = True
    del flags, pair_flags
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return Terms.of(pieces, np.searchsorted(boundaries, starts))


def pretokens(texts: pa.Array, specials: Sequence[str] = ()) -> Terms:
    """Split each text by ``SPLIT_PATTERN``, keeping each of ``specials`` as its own pre-token.

    The pattern runs only on distinct chunks that are not already a single plain word.
    """
    splitter = Split(Regex(SPLIT_PATTERN), "isolated")
    special_pattern = re.compile(
        "(" + ("|".join(map(re.escape, specials)) or "(?!)") + ")"
    )

    def split_chunk(chunk: str) -> list[str]:
        matches = []
        for i, part in enumerate(special_pattern.split(chunk)):
            matches += (
                [part]
                if i % 2
                else [match for match, _ in splitter.pre_tokenize_str(part)]
            )
        return matches

    chunk_terms = chunks(texts)
    is_plain = pc.match_substring_regex(
        chunk_terms.distinct, _PLAIN_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    chunk_splits = [
        split_chunk(chunk) for chunk in as_list(chunk_terms.distinct.filter(~is_plain))
    ]
    pretoken_counts = np.ones(len(is_plain), np.int32)
    pretoken_counts[~is_plain] = list(map(len, chunk_splits))
    chunk_indices = np.repeat(np.arange(len(pretoken_counts)), pretoken_counts)
    parts = pa.array(chain.from_iterable(chunk_splits), pa.string())
    encoded = pc.replace_with_mask(
        chunk_terms.distinct.take(chunk_indices), ~is_plain[chunk_indices], parts
    )
    encoded = encoded.dictionary_encode()
    expanded = pa.ListArray.from_arrays(
        lengths_to_offsets(pretoken_counts), encoded.indices
    ).take(chunk_terms.index)
    sequence = pa.DictionaryArray.from_arrays(
        expanded.values, encoded.dictionary, safe=False
    )
    return Terms.of(sequence, expanded.offsets.to_numpy()[chunk_terms.starts])
