"""Queries that run each operator on a full corpus table and return an auditable result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    xxhash64,
)

from offblock.filesystem import remove_at_exit
from offblock.llm.embedding_dedup import embedding_groups
from offblock.llm.mixing import Mixture, cyclic_weights
from offblock.llm.neighbours import NeighbourIndex
from offblock.llm.packing import pack_documents
from offblock.llm.ppm import PpmModel
from offblock.llm.quality import QualityModel
from offblock.llm.sharding import assign_shards
from offblock.llm.simhash import simhash_groups
from offblock.llm.tables import (
    LABEL_HOLDOUTS,
    TEXT_HOLDOUT,
    read_corpus_table,
    training_examples,
)
from offblock.llm.text import word_count
from offblock.llm.token_store import TokenStore
from offblock.llm.tokenizing import default_tokenizer_file, token_count
from offblock.llm.toxicity import ToxicityModel
from offblock.llm.unigram import UnigramModel
from offblock.scratch import new_path, stage

END_ID = 2
SHARDS = 16
SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 2048
PIECES_PER_SOURCE = 2
DECISION_THRESHOLD = 0.5
NUM_NEIGHBOURS = 10
QUERY_STRIDE = 100


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files, then read back each span and its checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = TokenStore.write(
        docs, new_path(spark, "tokens"), default_tokenizer_file(), END_ID
    )
    remove_at_exit(spark, store.path)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under PPM and under a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    train_docs = docs.filter(~TEXT_HOLDOUT.contains())
    unigram_model = UnigramModel.fit(train_docs)
    baseline = unigram_model.score(docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = PpmModel.fit(train_docs).score(docs).dropDuplicates(["doc_id"])
    return baseline.join(scores, "doc_id").select(
        "doc_id",
        TEXT_HOLDOUT.contains().alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_symbol",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row counts, prunable by language, source and size."""
    text = coalesce("text", lit(""))
    metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return assign_shards(metadata, ["lang", "source", "size"], SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    mixture = Mixture.plan(doc_sizes, col("size"), cyclic_weights(SOURCE_WEIGHTS))
    sampled_sizes = (
        mixture.apply(doc_sizes).groupBy("doc_id").agg(F.sum("size").alias("taken"))
    )
    targets = mixture.describe(doc_sizes).select(
        "doc.doc_id", "doc.size", "source_size", "target"
    )
    return targets.join(sampled_sizes, "doc_id", "left").fillna({"taken": 0})


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the labelled examples supporting it."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = ToxicityModel.fit(training_examples(spark, data_dir, "toxic"), docs)
    scored = model.score(docs)
    return scored.select(
        *_prediction_columns("toxic", col("toxicity.score")), "toxicity.evidence"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings by cosine similarity; flag the first in each as ``kept``."""
    groups = embedding_groups(
        read_corpus_table(spark, data_dir, "embeddings"), within="label"
    )
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding, scored by distance."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return (
        NeighbourIndex.build(vectors, NUM_NEIGHBOURS)
        .search(queries)
        .withColumnRenamed("distance", "score")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document's tokens in the training sequences."""
    return pack_into_sequences(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high-quality text."""
    model = QualityModel.fit(training_examples(spark, data_dir, "quality"))
    scored = model.score(read_corpus_table(spark, data_dir, "documents"))
    return scored.select(*_prediction_columns("quality", col("score")))


def pack_into_sequences(docs: DataFrame) -> DataFrame:
    """Pack each text's tokens plus an end token, separating exact duplicates and mixing sources."""
    size = token_count(docs, default_tokenizer_file()) + 1
    text_hash = xxhash64(coalesce("text", lit("")))
    return pack_documents(docs, size, text_hash, SEQUENCE_TOKENS, PIECES_PER_SOURCE)


def _prediction_columns(label: str, score: Column) -> list[Column]:
    return [
        col("doc_id"),
        LABEL_HOLDOUTS[label].contains().alias("held_out"),
        score.alias("score"),
        (score >= DECISION_THRESHOLD).cast("int").alias("predicted"),
    ]


UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' ')) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1e-1) / (SELECT n + 1e-1 * (v + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source
), quotas(step, quota) AS (
    SELECT 0, 0e0
    UNION ALL
    SELECT step + 1, coalesce((
        SELECT sum(CASE WHEN weight * quota > 3 * source_size THEN -2 ELSE 1 END * source_size)
            / sum(CASE WHEN weight * quota <= 3 * source_size THEN weight END)
        FROM sources), quota)
    FROM quotas WHERE step <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size,
    least(weight * (SELECT max(quota) FROM quotas), 3e0 * source_size) AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""
