"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory holds the Parquet tables ``documents``, ``labels`` and ``benchmark``. Each stage
consumes the full output of the previous one, and all but the last preserve the input columns.
Every stage processes texts without truncation and returns empty output for empty input. All
columns are nullable, and extra columns of any name pass through unchanged until packing drops them.
"""

import argparse
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from riskloom import build_session
from riskloom.llm.decontamination import ContainmentConfig, drop_contaminated
from riskloom.llm.documents import compute_dataset_version, read_table
from riskloom.llm.packing import PackingConfig, pack_sequences, explode_pieces
from riskloom.llm.personal_data import BootstrapConfig, redact
from riskloom.llm.quality import QualityRules, drop_low_quality
from riskloom.llm.simhash import SimHashConfig, drop_near_duplicates
from riskloom.llm.tokens import Vocabulary
from riskloom.sources.stored import SnapshotTable
from riskloom.sources.workspace import new_shared_path, short_lived_scratch

STAGE_SETTINGS = {
    "quality": QualityRules(),
    "near_dedup": SimHashConfig(shingle_words=3, max_distance=3),
    "decontamination": ContainmentConfig(),
    "pii": BootstrapConfig(),
    "packing": PackingConfig(),
}


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, given their source and language.

    Null and blank texts are also dropped, and a null source or language is treated as empty. Rows
    scoring exactly at the threshold are kept. Duplicate rows are all kept or all dropped.
    """
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality(
        docs, labels, col("source"), col("lang"), STAGE_SETTINGS["quality"]
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group.

    Null ids sort last, and ties on id are broken by a hash of the text. At most one copy of a
    duplicate row is kept, and all null and blank texts form a single group.
    """
    return drop_near_duplicates(docs, STAGE_SETTINGS["near_dedup"])


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of the item's length.

    Rows exactly at the threshold are dropped. Null and empty texts are kept, and duplicate rows
    are all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, STAGE_SETTINGS["decontamination"])


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    No rows are dropped, and duplicates are redacted identically. Rows with null text are unchanged.
    """
    n_chars = coalesce(length("text"), "n_chars").cast("long")
    return redact(docs, STAGE_SETTINGS["pii"]).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return the document pieces with their ids.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed.
    """
    return explode_pieces(
        pack_sequences(docs, Vocabulary.load(), STAGE_SETTINGS["packing"])
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage. A stage is
    recomputed if any of its dependencies changed: an input file, its own or an upstream stage's
    settings, or, for packing, the tokenizer.
    """
    output_dir = output_dir or new_shared_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    version = compute_dataset_version(spark, sf_dir, "documents", "labels", "benchmark")
    for name, stage in STAGES:
        version = _derive_stage_version(version, name)
        table = SnapshotTable(spark, f"{output_dir}/{name}")
        if not table.writes() or table.current().batch != version:
            with short_lived_scratch():
                table.replace(stage(spark, docs, sf_dir), version)
        docs = table.read()
    return docs


def _derive_stage_version(input_version: str, stage: str) -> str:
    """Hash a stage's input version, name and configuration into its output version."""
    vocabulary = Vocabulary.load().definition if stage == "packing" else ""
    hash_input = f"{input_version} {stage} {STAGE_SETTINGS.get(stage)} {vocabulary}"
    return sha256(hash_input.encode()).hexdigest()[:16]


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds the input tables")
    parser.add_argument("output_dir", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
