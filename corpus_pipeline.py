"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the corpus directory, which provides labelled examples for the two classifiers. All
stages but the last preserve their input columns. Null texts are treated as empty, rows without a
``doc_id`` are dropped during deduplication, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from offblock.errors import TableStateError
from offblock.filesystem import create_marker, exists, qualified, read_bytes
from offblock.llm.mixing import Mixture, cyclic_weights
from offblock.llm.quality import QualityModel
from offblock.llm.queries import DECISION_THRESHOLD, SOURCE_WEIGHTS, pack_into_sequences
from offblock.llm.simhash import drop_near_duplicates
from offblock.llm.tables import read_corpus_table, training_examples
from offblock.llm.text import word_count
from offblock.llm.toxicity import ToxicityModel
from offblock.scratch import stage
from offblock.session import build_session
from offblock.sources.committed import VersionLog


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = QualityModel.fit(training_examples(spark, sf_dir, "quality"))
    scored_df = model.score(_wrap_in_struct(docs), "doc.text")
    return scored_df.filter(col("score") >= DECISION_THRESHOLD).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the nearest-neighbour classifier flags as toxic."""
    model = ToxicityModel.fit(training_examples(spark, sf_dir, "toxic"), docs)
    scored_df = model.score(_wrap_in_struct(docs), "doc.text")
    return scored_df.filter(col("toxicity.score") < DECISION_THRESHOLD).select("doc.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of SimHash near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the total word count."""
    return Mixture.plan(docs, word_count("text"), cyclic_weights(SOURCE_WEIGHTS)).apply(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences, keeping copies of a document in separate sequences."""
    return pack_into_sequences(docs)


STAGES = [
    ("quality", keep_good_prose),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def run_resumable(
    spark: SparkSession, sf_dir: str, folder: str
) -> dict[str, DataFrame]:
    """Run all stages with durable checkpoints in ``folder`` and return the outputs by stage name.

    A rerun resumes after the last completed stage, so the corpus must not change between runs.
    Raises ``TableStateError`` if ``folder`` was initialized for a different corpus directory.
    """
    corpus_uri = qualified(spark, sf_dir)
    marker_path = f"{folder}/corpus"
    if not exists(spark, marker_path):
        create_marker(spark, marker_path, corpus_uri)
    if read_bytes(spark, marker_path).decode() != corpus_uri:
        raise TableStateError(f"{folder} holds the stages of another corpus.")
    docs = read_corpus_table(spark, sf_dir, "documents")
    results = {}
    for name, transform in STAGES:
        version_log = VersionLog(spark, f"{folder}/{name}")
        if not version_log.latest():
            with version_log.writing(name) as path:
                transform(spark, docs, sf_dir).write.parquet(path)
        docs = results[name] = spark.read.parquet(version_log.latest())
    return results


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the places of all pieces, as Parquet"
    )
    parser.add_argument(
        "--stages", help="a folder that keeps each stage, to resume after a stop"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    if exists(spark, args.output):
        parser.error(f"{args.output} already exists")
    if args.stages:
        results = run_resumable(spark, args.corpus, args.stages)
        for name, stage_df in results.items():
            print(f"{name}: {stage_df.count():,} rows")
        *_, packed_df = results.values()
    else:
        packed_df = run(spark, args.corpus)
    packed_df.write.parquet(args.output)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a ``doc`` struct so that score columns cannot overwrite input columns."""
    return docs.select(struct("*").alias("doc"))


if __name__ == "__main__":
    main()
