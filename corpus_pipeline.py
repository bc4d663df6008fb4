"""From raw documents to packed training sequences.

Each stage consumes the output of the previous one. Edge cases behave as documented by the operators: null and blank
texts fail the quality rules, duplicate rows are deduplicated, and extra columns are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from afterfill.llm.mixing import CorpusMix
from afterfill.llm.near_duplicates import drop_near_duplicates
from afterfill.llm.quality import filter_documents
from afterfill.llm.queries import MIX_CONFIG, packing_layout, read_table
from afterfill.llm.secrets import redact_secrets
from afterfill.session import build_session
from afterfill.workspace import new_scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-host boilerplate, and drop documents that are short, repetitive or left with too little content."""
    return filter_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all credentials, including encoded ones."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop, truncate or repeat documents so that each source meets its target share. Repeats keep their doc_id."""
    return CorpusMix(docs, MIX_CONFIG).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row of the mixed corpus and return each chunk's token ids, sequence and offset.

    ``packing.assemble_sequences`` builds the training sequences from this result alone.
    """
    return packing_layout(docs, with_ids=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each output under the checkpoint directory."""
    docs = read_table(spark, sf_dir)
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, apply_stage in STAGES:
        stage_df = apply_stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder holding documents.parquet"
    )
    parser.add_argument(
        "--result",
        required=True,
        help="new folder in which to save the packed pieces as Parquet",
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.result)


if __name__ == "__main__":
    main()
