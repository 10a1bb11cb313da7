"""Count tokens per document without materializing the documents' token ids."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from starfold.llm.pretokens import (
    encode_in_batches,
    load_tokenizer,
    pretokens,
    special_tokens,
)
from starfold.llm.terms import BROADCAST_BYTES, sum_over_terms, build_vocabulary


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` per row, using a byte-level tokenizer.

    BPE merges never cross pre-token boundaries, so each distinct pre-token in the corpus is
    encoded once. The token counts are then joined to the documents' pre-token frequencies and
    summed. A special token in the text counts as a single token, and no tokens are added.

    Null or empty text has zero bytes and zero tokens. Duplicate rows and null ids are counted
    like any other row, other columns are ignored, and empty input returns no rows.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel) and tokenizer.normalizer is None
    )
    if (
        not is_plain_byte_level
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
    specials = special_tokens(tokenizer)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @arrow_udf("bigint")
    def count_term_tokens(terms: pa.Array) -> pa.Array:
        return pa.array(
            map(len, encode_in_batches(broadcast_tokenizer.value, terms)), pa.int64()
        )

    vocabulary = build_vocabulary(docs, lambda texts: pretokens(texts, specials))
    tokens_per_term = vocabulary.select(
        "term", "uses", count_term_tokens("term").alias("n_tokens")
    )
    counts = sum_over_terms(
        docs,
        lambda texts: pretokens(texts, specials).frequencies(),
        tokens_per_term,
        broadcast_bytes,
    )
    return counts.select("doc_id", "n_bytes", "n_tokens")
