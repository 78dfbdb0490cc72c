"""Predefined jobs over a directory of Parquet tables: ``documents``, ``labels``, ``embeddings`` and ``conversations``.

Each job applies one operator to a whole table and returns a compact report, with large values replaced by digests
so that two runs can be compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from stallwise.llm import (
    bpe,
    minhash,
    neighbours,
    packing,
    pii,
    pii_rules,
    quality,
    secret_scan,
    simhash,
    toxicity,
)
from stallwise.llm.alignment import align_tokenizers
from stallwise.llm.documents import filter_by_ids
from stallwise.llm.line_dedup import remove_duplicate_units
from stallwise.llm.lm_scoring import cross_entropy_difference
from stallwise.llm.prefix_trie import PrefixTrie, build_trie, compute_end_digests
from stallwise.llm.tokenizer_pair import TokenizerPair
from stallwise.llm.vocabularies import read_ranks, tokenizer_path

PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
TOXICITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def scan_secrets(spark: SparkSession, source: str) -> DataFrame:
    """Report credentials per document: counts and a digest of the generic rule matches, plus a list of all spans."""
    kinds = [rule.kind for rule in secret_scan.GENERIC_RULES]
    scanned = secret_scan.find_secrets(read_table(spark, source, "documents"))
    return _build_span_report(
        scanned, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def screen_quality(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate each document on length, repetition and similarity to the documents labelled as high quality."""
    docs = read_table(spark, source, "documents")
    scored = quality.evaluate_quality(
        docs, quality.fit_log_ratios(_filter_trusted_docs(docs, source), docs)
    )
    return scored.select(*scored.drop("log_ratio").columns, "log_ratio")


def pack_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Assign every document piece a position in a 2048-token training sequence."""
    return build_packing_plan(read_table(spark, source, "documents"), tokenizers)


def build_packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Return the pieces and their packed positions, with each piece's token ids replaced by their CRC-32."""
    pieces = packing.tokenize_and_split(
        docs, tokenizer_path(PACKING_TOKENIZER_FILE, tokenizers), by_words=True
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def score_cross_entropy(spark: SparkSession, source: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality set and the full corpus; lower is better."""
    docs = read_table(spark, source, "documents")
    return cross_entropy_difference(docs, _filter_trusted_docs(docs, source))


def encode_and_decode(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks = read_ranks(spark, tokenizer_path(BPE_RANKS_FILE, tokenizers))
    encoded = bpe.encode_documents(read_table(spark, source, "documents"), ranks)
    return bpe.decode_documents(encoded, ranks).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def group_by_simhash(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, source, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def scan_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Report PII per document: counts and a digest of the rule matches, plus a list of all spans.

    The corpus has no hand-annotated spans, so the tagger is trained on the rule matches, augmented with variants
    that the rules miss.
    """
    docs = read_table(spark, source, "documents")
    tagger = pii.train_tagger(
        docs.select("text", pii.rule_spans().alias("spans")),
        steps=800,
        with_variants=True,
    )
    return _build_span_report(
        pii.find_pii(docs, tagger), col("rule_spans"), pii_rules.PII_KINDS
    )


def find_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product, excluding itself, of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return neighbours.search_index(
        neighbours.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )


def remove_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines and long passages that occur earlier in the corpus, and report the removed positions."""
    return remove_duplicate_units(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans. ``held_out`` marks the 20% excluded from training."""
    tagged = toxicity.tag_toxicity(
        read_table(spark, source, "documents"), train_toxicity_tagger(spark, source)
    )
    return tagged.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _listed(col("toxic_spans")).alias("spans"),
    )


def train_toxicity_tagger(spark: SparkSession, source: str) -> toxicity.ToxicityTagger:
    """Train a toxicity tagger on the ``labels`` table, holding out 20% for evaluation."""
    labels = read_table(spark, source, "labels").filter(~_is_holdout())
    return toxicity.train_from_documents(read_table(spark, source, "documents"), labels)


def group_by_minhash(spark: SparkSession, source: str) -> DataFrame:
    """Return the smallest id in each document's near-duplicate group, using 80% similarity on word bigrams."""
    return minhash.group_near_duplicates(
        read_table(spark, source, "documents"), shingle_words=2
    )


def share_prefixes(spark: SparkSession, source: str) -> DataFrame:
    """Report common conversation prefixes and the bytes of text that prefix sharing would save."""
    return build_trie_report(build_trie(read_table(spark, source, "conversations")))


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes, each with a digest of the ids that end there. Each byte counts as one token."""
    return trie.nodes.join(compute_end_digests(trie.ends), "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_bytes AS saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) AS ends_sha256",
    )


def align_tokens(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document and report how common the pairings are in the corpus."""
    pair = TokenizerPair.read(
        spark, *(tokenizer_path(name, tokenizers) for name in ALIGNMENT_TOKENIZER_FILES)
    )
    aligned = align_tokenizers(read_table(spark, source, "documents"), pair).documents
    return aligned.withColumn(
        "groups_sha256", expr("IF(n_groups > 0, sha2(groups, 256), '')")
    ).drop("groups")


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _filter_trusted_docs(docs: DataFrame, source: str) -> DataFrame:
    return filter_by_ids(
        docs, read_table(docs.sparkSession, source, "labels").filter("quality = 1")
    )


def _listed(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def _build_span_report(
    scanned: DataFrame, base_spans: Column, kinds: Sequence[str]
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_listed(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *map(count_spans, kinds), digest, _listed(col("spans")).alias("spans")
    )
