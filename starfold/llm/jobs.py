"""Corpus jobs that run the operators with production settings on a directory of input tables.

    documents      doc_id, text, lang
    labels         doc_id, quality (0 or 1), for a subset of the documents
    pages          page_id, url, html
    conversations  conv_id, turn, role, text

See each operator's docstring for how it handles nulls, duplicates and other edge cases.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size, struct

from starfold.llm import bpe, html_text, language, packing, quality
from starfold.llm.chat import format_chats
from starfold.llm.corpus import read_table, repartition_small_table
from starfold.llm.exact_dedup import find_exact_duplicates
from starfold.llm.jaccard import find_near_duplicates
from starfold.llm.ppm import compute_ppm_scores, compute_unigram_scores
from starfold.llm.pretokens import tokenizer_path
from starfold.llm.token_counts import count_tokens
from starfold.llm.tokenizing import ID_BYTES, tokenize

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and a decision list learned from labels."""
    docs = _read_documents(spark, input_dir).select("doc_id", "text")
    rules = quality.learn_quality_rules(docs, read_table(spark, input_dir, "labels"))
    return quality.evaluate_quality(docs, rules).drop("text")


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    ranks = bpe.Ranks.read(tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    serialized_ids = [
        rank.to_bytes(ID_BYTES, "little") for rank in range(len(ranks.pieces))
    ]
    ids = col("ids")
    return bpe.encode(_read_documents(spark, input_dir), ranks).select(
        "doc_id",
        size(ids).cast("bigint").alias("n_tokens"),
        sha2(bpe.concat_pieces(ids, serialized_ids), 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, ranks), 256).alias("decoded_sha256"),
    )


def token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    counts = count_tokens(
        _read_documents(spark, input_dir),
        tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicates(_read_documents(spark, input_dir))


def exact_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is canonical."""
    return find_exact_duplicates(
        _read_documents(spark, input_dir), fold_case=True, keep_largest=True
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% excluded from training."""
    docs = _read_documents(spark, input_dir)
    predictions = language.identify_languages(docs, train_language_id_model(docs))
    return predictions.select(
        "doc_id", _in_fold(2, of=4).alias("held_out"), "lang_pred", "score"
    )


def train_language_id_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model on the 75% training split."""
    return language.fit_language_model(docs.filter(~_in_fold(2, of=4)))


def lm_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute PPM and unigram scores. ``held_out`` flags the 20% excluded from training."""
    docs = _read_documents(spark, input_dir)
    held_out = _in_fold(1, of=5)
    join_key = struct("doc_id", "text_hash").alias("row")
    unigram_scores = compute_unigram_scores(docs, ~held_out).withColumn("row", join_key)
    ppm_scores = compute_ppm_scores(docs, ~held_out).select(
        join_key, "score", "bits_per_byte"
    )
    return unigram_scores.join(ppm_scores.dropDuplicates(["row"]), "row").select(
        "doc_id",
        held_out.alias("held_out"),
        *[
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
            "bits_per_byte",
        ],
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's sequence id and offset."""
    return build_piece_layout(_read_documents(spark, input_dir), tokenizer_dir)


def build_piece_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's sequence id and offset, with a checksum in place of its token ids."""
    tokenized = tokenize(
        docs, tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), EOS_TOKEN_ID
    )
    pieces = packing.split_into_pieces(tokenized, SEQUENCE_TOKENS).withColumn(
        "ids", crc32("ids")
    )
    return packing.assign_sequences(
        pieces.withColumnRenamed("ids", "ids_crc32"), SEQUENCE_TOKENS
    )


def chat_transcripts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Repair each conversation and render it as a transcript."""
    return format_chats(read_table(spark, input_dir, "conversations"))


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on labels derived from the markup."""
    pages = repartition_small_table(read_table(spark, input_dir, "pages")).select(
        "page_id", "url", "html"
    )
    model = html_text.fit_extractor(html_text.label_by_markup(pages))
    texts = html_text.extract_text(pages, model).drop("html")
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, input_dir, "documents"))


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32, so other tools can reproduce it. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
